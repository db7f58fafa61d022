"""Joins on keys of which a few hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 1 << 13


def join_with_frequent_apart(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """The inner join of ``rows`` and ``table`` on ``key``, however often a key occurs.

    Keys with more than one in 8192 of the rows are fewer than 8192; their part of
    ``table`` is broadcast, and their rows stay where they are.  The other keys are joined
    by a shuffle, in which none of them is large.  ``table`` has few rows per key, and
    ``rows`` is read several times, so it should be stored or cached.
    """
    total = rows.agg(F.count("*").alias("total"))
    frequent = rows.groupBy(key).agg(F.count("*").alias("times")).crossJoin(F.broadcast(total))  # one row
    frequent = F.broadcast(frequent.where(F.col("times") * FREQUENT > F.col("total")).select(key))
    large = rows.join(F.broadcast(table.join(frequent, key, "left_semi")), key)
    return large.unionByName(rows.join(frequent, key, "left_anti").join(table, key))
