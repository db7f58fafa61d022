"""Seeded, exact-size train/test assignment independent of partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datataller.operators.ordering import global_positions


def split_key(id_col: str, seed: int) -> F.Column:
    """Lower-case md5 hex of ``'<seed>:<id>'``: a stable pseudo-random key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def train_test_split(df: DataFrame, id_col: str, test_size: float = 0.3,
                     seed: int = 42, out: str = "is_test") -> DataFrame:
    """Add ``is_test``: true for exactly ``ceil(test_size * n)`` rows, those
    with the smallest split key (ties by smaller id).  Ids must be unique.
    No row order, partitioning or file layout changes the result, which is
    stored once and can be read often."""
    ranked = global_positions(df.withColumn("_key", split_key(id_col, seed)), ["_key", id_col], out="_pos")
    cut = F.ceil(F.col("_total").cast("decimal(38,0)") * F.lit(Decimal(str(test_size))))
    return ranked.withColumn(out, F.col("_pos") <= cut).drop("_key", "_pos", "_total")
