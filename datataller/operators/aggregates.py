"""Totals, grouped figures and numeric profiles.

Conventions shared by every operator here: NaN counts as missing, sums over
no values are 0, means and deviations over no values are NULL, and grouped
results leave out the group of a missing key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from datataller.operators.quantiles import exact_quantiles


def _num(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(name), F.col(name))
    return F.col(name)


def keys_present(keys: Sequence[str]) -> Column:
    """True when none of ``keys`` is NULL."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def total_sum(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """One row: the sum of the column's values, 0 when there are none."""
    return df.agg(F.coalesce(F.sum(_num(df, col)), F.lit(0)).alias(alias or f"sum_{col}"))


def total_mean(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """One row: the mean of the column's values, NULL when there are none."""
    return df.agg(F.avg(_num(df, col)).alias(alias or f"mean_{col}"))


def distinct_count(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """One row: the exact number of distinct non-missing values."""
    return df.agg(F.count_distinct(_num(df, col)).alias(alias or f"distinct_{col}"))


def group_sum(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Sum per group of non-missing keys; 0 for a group without values."""
    keys = list(keys)
    return (df.where(keys_present(keys))
            .groupBy(*keys)
            .agg(F.coalesce(F.sum(_num(df, col)), F.lit(0)).alias(alias or f"sum_{col}")))


def sum_by_date(df: DataFrame, date_col: str, col: str, alias: str | None = None) -> DataFrame:
    """Daily sums keyed by the calendar date of ``date_col``; days without
    rows are absent."""
    return group_sum(df.withColumn(date_col, F.to_date(date_col)), [date_col], col, alias)


def group_mean(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Mean per group of non-missing keys; NULL for a group without values."""
    keys = list(keys)
    return (df.where(keys_present(keys))
            .groupBy(*keys).agg(F.avg(_num(df, col)).alias(alias or f"mean_{col}")))


def mean_by_month(df: DataFrame, month_col: str, col: str, alias: str | None = None) -> DataFrame:
    """Mean per month label with the label's calendar number (1..12, NULL for
    labels that are not month names) for ordering; years pool."""
    from datataller.functions.text import month_ordinal
    return (group_mean(df, [month_col], col, alias)
            .withColumn("month_order", month_ordinal(month_col)))


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact profile of numeric columns, one row per column: ``field, count,
    mean, std`` (sample, NULL below two values), ``min, q25, q50, q75, max``.
    Quartiles interpolate linearly at position (n - 1) p."""
    if cols is None:
        cols = [f.name for f in df.schema.fields
                if isinstance(f.dataType, (T.IntegralType, T.FractionalType))]
    cols = list(cols)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), _num(df, c).cast("double").alias("value"))
        for c in cols])).alias("_fv")).select("_fv.field", "_fv.value")
    stats = long.groupBy("field").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quart = exact_quantiles(long, ["field"], "value", [0.25, 0.5, 0.75]).drop("n")
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("field"))
    return (stats.join(quart, "field", "left")
            .select("field", F.col("count").cast("bigint").alias("count"), "mean",
                    F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                    F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"),
                    "max", order.alias("_order")))


def approx_describe_numeric(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_numeric`, with quartiles from Spark's mergeable
    quantile sketch (rank error about ``1 / accuracy`` of the count)."""
    cols = list(cols)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), _num(df, c).cast("double").alias("value"))
        for c in cols])).alias("_fv")).select("_fv.field", "_fv.value")
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("field"))
    return (long.groupBy("field").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        q.alias("_q"), F.max("value").alias("max"))
        .select("field", F.col("count").cast("bigint").alias("count"), "mean",
                F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                F.col("_q")[2].alias("q75"), "max", order.alias("_order")))
