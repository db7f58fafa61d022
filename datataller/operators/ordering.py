"""Rows in global order, cut into parts of similar size.

A window over a whole table, or over a group that holds a third of it, sorts in
one task.  Here Spark samples the sort key and deals the rows to consecutive
ranges instead; whatever the values look like, the ranges are about even, and a
small table of their sizes tells where each one starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from datataller.session import stored


def range_parts(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` with ``_part``, which never decreases along ``order``.

    Rows with equal keys share a part, so keys should be unique or nearly so.  The
    result is stored: ranges come from a sample, and a second one could differ.
    """
    dealt = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    return stored(dealt, "ordered")


def global_positions(df: DataFrame, order: Sequence[str], out: str = "position") -> DataFrame:
    """Add ``out``, the 1-based position of each row in ascending ``order``, and
    ``_total``, the number of rows."""
    rows = range_parts(df, order)
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"),
                          F.sum("_size").over(Window.partitionBy()).alias("_total"))
    inside = Window.partitionBy("_part").orderBy(*order)
    # One row per shuffle partition, so the table of starts is always small.
    return (rows.join(F.broadcast(starts), "_part")
            .withColumn(out, F.col("_start") + F.row_number().over(inside))
            .drop("_part", "_start"))
