"""Column selection, row completeness and derived columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project the named columns (unknown names raise)."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the named columns; unlike ``DataFrame.drop`` an unknown name
    raises, so a typo cannot leave a label among the features."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return df.drop(*cols)


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep rows where no column (or none of ``cols``) is NULL or NaN."""
    cols = list(cols) if cols is not None else df.columns
    fractional = {f.name for f in df.schema.fields
                  if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    present = [F.col(c).isNotNull() & (~F.isnan(c) if c in fractional else F.lit(True)) for c in cols]
    return df.where(reduce(lambda a, b: a & b, present))


def derive_scaled(df: DataFrame, col: str, factor: float, out: str) -> DataFrame:
    """Append ``out = col * factor``."""
    return df.withColumn(out, F.col(col) * F.lit(factor))
