"""Even shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring of hash values.  A key belongs to the
next point clockwise; keys that overflow a full shard continue to the next
point whose shard has room.  Capacities add up to the number of rows, so
shards differ by at most one row, while most keys stay where the ring puts
them when the number of shards changes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POINTS = 128


def ring(shards: int, points: int = POINTS) -> tuple[list[int], list[int]]:
    """The ring as ``(arcs, owners)``: the arc that each place of the ring lies
    on, and the shard that owns the point at each arc's end."""
    places = 1 << max(16, (16 * shards * points).bit_length())
    nodes = sorted((xxhash.xxh64_intdigest(f"{shard}/{point}") % places, shard)
                   for shard in range(shards) for point in range(points))
    ends = [place for place, _ in nodes]
    return [bisect_left(ends, place) % len(ends) for place in range(places)], [shard for _, shard in nodes]


def deal_arcs(arc_rows: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows of each arc to shards.

    Returns runs ``(arc, first, last, shard, slot)``: the arc's rows ranked
    ``first`` to ``last`` take the shard's slots from ``slot`` on.  A shard
    takes rows of its own arcs first; what overflows continues clockwise.
    """
    total = sum(arc_rows.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used: dict[int, int] = defaultdict(int)
    runs, overflow = [], []

    def take(arc: int, first: int, shard: int) -> int:
        taken = min(arc_rows[arc] - first, room[shard] - used[shard])
        if taken:
            runs.append((arc, first, first + taken - 1, shard, used[shard]))
            used[shard] += taken
        return first + taken

    for arc in sorted(arc_rows):
        first = take(arc, 0, owners[arc])
        if first < arc_rows[arc]:
            overflow.append((arc, first))
    for arc, first in overflow:
        following = arc
        while first < arc_rows[arc]:
            following = (following + 1) % len(owners)
            first = take(arc, first, owners[following])
    return runs


def assign_shards(docs: DataFrame, shards: int, points: int = POINTS) -> DataFrame:
    """All columns of ``docs`` plus ``shard`` (0 to ``shards`` - 1) and ``slot``
    (the row's place in its shard, gapless from 0).

    ``doc_id`` is the key.  Only the row counts of the ring's arcs (at most
    ``shards * points``) reach the driver, which deals out runs of rows; each
    row then finds its run by its rank within its arc.  Rows without a
    ``doc_id`` share one place of the ring and still fill shards evenly, as do
    rows that repeat one.  An empty table gives an empty result.  Columns named
    ``shard`` or ``slot`` are replaced; no other names clash.
    """
    spark = docs.sparkSession
    arcs, owners = ring(shards, points)
    places = spark.createDataFrame(list(enumerate(arcs)), "place int, arc int")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(len(arcs))).cast("int")

    def on_ring(rows: DataFrame) -> DataFrame:
        return rows.withColumn("place", place).join(F.broadcast(places), "place")

    counts = on_ring(docs.select("doc_id")).groupBy("arc").count().collect()
    runs = spark.createDataFrame(deal_arcs({r["arc"]: r["count"] for r in counts}, owners, shards),
                                 "arc int, first long, last long, shard int, slot long")
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = on_ring(docs.select("doc_id", F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row")))
    rank = F.row_number().over(Window.partitionBy("arc").orderBy("doc_id")) - 1
    rows = rows.select("arc", "row", rank.cast("long").alias("rank")).join(F.broadcast(runs), "arc")
    return rows.where("rank between first and last").select(
        "row.*", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))
