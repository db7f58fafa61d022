"""Tables behind dashboards and charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def kpi_table(df: DataFrame, metrics: Sequence[tuple[str, Column]]) -> DataFrame:
    """Named headline figures computed in one aggregation and returned as
    ``(metric, value)`` rows (value as double)."""
    names = [m for m, _ in metrics]
    wide = df.agg(*[expr.cast("double").alias(f"_m{i}") for i, (_, expr) in enumerate(metrics)])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(f"_m{i}").alias("value"))
        for i, n in enumerate(names)])).alias("_kv")).select("_kv.metric", "_kv.value")


def chart_series(df: DataFrame, x: str, y: str, agg: str | None = None) -> DataFrame:
    """A chart series ordered by ``x``: ``y`` aggregated per non-null ``x``
    with ``agg`` (``sum``, ``mean``, ``count``), or the plain pairs when
    ``agg`` is None (one bar per row)."""
    if agg is None:
        return df.select(x, y).orderBy(x)
    fn = {"sum": lambda c: F.coalesce(F.sum(c), F.lit(0)), "mean": F.avg,
          "count": F.count}[agg]
    return df.where(F.col(x).isNotNull()).groupBy(x).agg(fn(y).alias(y)).orderBy(x)
