"""Exact quantiles and order statistics without gathering a group into one
buffer.

Spark's ``percentile`` keeps every value of a group in one aggregation
buffer, which does not survive a group holding a third of a large table.
Here the distinct values are counted and put in global order by ranges of
(group, value), see ``operators.ordering``.  Running totals over the ranges
tell which of them hold a wanted rank, and only those are sorted.

Quantiles interpolate linearly at position ``(n - 1) p`` (0-based), so
1, 2, 4, 10 give 1.75, 3 and 5.5 for p = 0.25, 0.5, 0.75.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from datataller.operators.ordering import range_parts


def values_at_ranks(counts: DataFrame, groups: Sequence[str], ranks: Callable[[Column], Column]) -> DataFrame:
    """Order statistics of grouped values.

    ``counts`` holds ``groups``, ``_v`` (an orderable value, no NULLs) and
    ``_c`` (rows holding that value, at least 1), one row per group and
    value.  ``ranks(n)`` builds, from a group's row count ``n``, an array of
    wanted 0-based ranks in ascending value order.  The result has one row
    per group and wanted rank below ``n``: ``groups``, ``_n``, ``_i`` (index
    into the rank array), ``_v`` (the value at that rank) and ``_below``
    (rows of the group with a smaller value).  Groups with a NULL are absent.
    """
    keys = [*groups, "_part"]
    rows = range_parts(counts, [*groups, "_v"])
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(*keys).agg(F.sum("_c").alias("_size"))
             .withColumn("_first", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
             .withColumn("_n", F.sum("_size").over(group))
             .withColumn("_ranks", ranks(F.col("_n")).cast("array<bigint>")))
    wanted = parts.where(F.exists("_ranks", lambda r: (r >= F.col("_first")) & (r < F.col("_first") + F.col("_size"))))

    up_to_here = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (rows.join(wanted.drop("_size"), keys)
              .withColumn("_end", F.col("_first") + F.sum("_c").over(up_to_here))
              .withColumn("_below", F.col("_end") - F.col("_c")))
    return (ranked.select(*groups, "_n", "_v", "_below", "_end", F.posexplode("_ranks").alias("_i", "_r"))
            .where((F.col("_r") >= F.col("_below")) & (F.col("_r") < F.col("_end")))
            .select(*groups, "_n", "_i", "_v", "_below"))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value: str | Column,
                    probs: Sequence[float], prefix: str = "q") -> DataFrame:
    """One row per group with ``n`` (non-null values) and ``{prefix}0..`` the
    quantiles at ``probs``; groups without values are absent.  NaN counts as
    missing."""
    groups = list(group_cols)
    v = F.col(value) if isinstance(value, str) else value
    whole_table = not groups
    if whole_table:
        df, groups = df.withColumn("_all", F.lit(0)), ["_all"]
    vals = (df.select(*groups, v.cast("double").alias("_v"))
            .where(F.col("_v").isNotNull() & ~F.isnan("_v")))
    counts = vals.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))

    def position(n: Column, p: float) -> Column:
        return (n - 1) * F.lit(float(p))

    def neighbour_ranks(n: Column) -> Column:
        # Ranks 2i and 2i + 1 are the lower and upper neighbours of target i.
        return F.array(*[r for p in probs
                         for r in (F.floor(position(n, p)), F.ceil(position(n, p)))])

    hits = values_at_ranks(counts, groups, neighbour_ranks)
    at = hits.groupBy(*groups, "_n").agg(*[
        F.max(F.when(F.col("_i") == k, F.col("_v"))).alias(f"_r{k}") for k in range(2 * len(probs))])
    quantiles = []
    for i, p in enumerate(probs):
        pos = position(F.col("_n"), p)
        lo, hi = F.col(f"_r{2 * i}"), F.col(f"_r{2 * i + 1}")
        quantiles.append((lo + (hi - lo) * (pos - F.floor(pos))).alias(f"{prefix}{i}"))
    result = at.select(*groups, F.col("_n").alias("n"), *quantiles)
    return result.drop("_all") if whole_table else result
