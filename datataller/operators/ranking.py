"""Latest versions, per-group top-k and equal-count bins without a single-task
window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from datataller.operators.quantiles import values_at_ranks


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is greatest in ``order`` (compared
    left to right), all columns kept.  Partial aggregation keeps only one
    candidate per key and task before the shuffle."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]),
                    F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(best.alias("_row")).select(*keys, *[
        F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their 1-based rank.
    Spark plans a per-task limit before the shuffle, so a group sends at
    most ``k`` rows per task."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def head_rows(df: DataFrame, order_by: Sequence[Column | str], n: int = 5,
              number_col: str | None = None) -> DataFrame:
    """The first ``n`` rows in the given order (a per-task top-n, then a
    merge of at most ``n`` rows per task)."""
    top = df.orderBy(*order_by).limit(n)
    if number_col:
        top = top.withColumn(number_col, F.row_number().over(
            Window.orderBy(*order_by)).cast("int"))
    return top


def order_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows in ascending key order, applied once at the end of a report."""
    return df.orderBy(*keys)


def equal_count_bins(df: DataFrame, value: str, tiebreak: str, bins: int,
                     out: str = "bin") -> DataFrame:
    """Add ``out``: the equal-count bin (1..``bins``) of each row in the order
    ``(value, tiebreak)``.  The row at 0-based position ``i`` of ``n`` falls
    in bin ``floor(bins * i / n) + 1``; rows equal in both columns share a
    bin.  ``value`` and ``tiebreak`` must not be NULL.

    No rows are sorted: the value holding each bin's first position is an
    order statistic of the per-value counts, and the tiebreak value inside
    that value's ties another one (see ``quantiles.values_at_ranks``).  The
    at most ``bins - 1`` cut keys reach the driver and become one column
    expression."""
    def first_positions(n: Column) -> Column:
        return F.array(*[F.floor((n * d + (bins - 1)) / bins) for d in range(1, bins)])

    keyed = df.select(F.lit(0).alias("_all"), F.col(value).alias("_v"), F.col(tiebreak).alias("_tb"))
    by_value = keyed.groupBy("_all", "_v").agg(F.count(F.lit(1)).alias("_c"))
    cut_values = (values_at_ranks(by_value, ["_all"], first_positions)
                  .select(F.col("_i").alias("_d"), F.col("_v").alias("_cut_v"),
                          (F.floor(((F.col("_i") + 1) * F.col("_n") + (bins - 1)) / bins)
                           - F.col("_below")).alias("_tie_rank")))
    # At most bins - 1 rows: taken to the driver and back as a small local
    # table, so the second pass does not carry the first one's plan.
    spark = df.sparkSession
    cut_rows = cut_values.collect()
    if not cut_rows:
        return df.withColumn(out, F.lit(1))
    value_type = keyed.schema["_v"].dataType.simpleString()
    cut_table = spark.createDataFrame(
        [(r._d, r._cut_v, r._tie_rank) for r in cut_rows],
        f"_d int, _cut_v {value_type}, _tie_rank bigint")
    ties = (keyed.join(F.broadcast(cut_table), keyed["_v"] == cut_table["_cut_v"], "inner")
            .groupBy("_d", "_tie_rank", F.col("_tb").alias("_v"))
            .agg(F.count(F.lit(1)).alias("_c")))
    cut_ties = values_at_ranks(ties, ["_d", "_tie_rank"], lambda n: F.array(F.col("_tie_rank")))
    tie_of = {r._d: r._v for r in cut_ties.select("_d", "_v").collect()}
    cuts = [(r._cut_v, tie_of[r._d]) for r in cut_rows]
    v, tb = F.col(value), F.col(tiebreak)
    position = F.lit(1)
    for cut_v, cut_tb in cuts:
        reached = (v > F.lit(cut_v)) | ((v == F.lit(cut_v)) & (tb >= F.lit(cut_tb)))
        position = position + F.when(reached, F.lit(1)).otherwise(F.lit(0))
    return df.withColumn(out, position.cast("int"))
