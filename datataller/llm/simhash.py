"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most two bits agree, in one of their two
32-bit halves, in all bits or all but one.  So each distinct fingerprint is
indexed under 64 keys, one half each with one bit left out, and fingerprints
that meet under a key are compared in full.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datataller.session import ship_package

from .common import ROW_KEY, stored, text_slices, with_row_keys
from .components import connected_components

HALVES = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
MAX_DISTANCE = 2
_CHUNK = 1 << 16


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text, as a signed long.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  Each run of ``shingle`` words, repeats included, votes with
    its XXH64; a text with fewer words votes once as a whole, and one without
    words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:] - 1
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _CHUNK):
        spans = zip(starts[at:at + _CHUNK].tolist(), ends[at:at + _CHUNK].tolist())
        hashes = np.array([digest(joined[s:e], 42) for s, e in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` (long), one row per input row."""
    ship_package(docs.sparkSession)

    def compute(batches):
        for batch in text_slices(batches):
            values = [text_fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


# 32 masks for the low half, then 32 for the high half, each without one bit.
KEY_MASKS = [half & ~(1 << bit) for half in HALVES for bit in range(64) if half >> bit & 1]


def fingerprint_links(distinct: DataFrame, crowded: int = 256) -> DataFrame:
    """Pairs ``(a, b)``, a < b, that link all fingerprints at most two bits apart.

    ``distinct`` holds each ``fingerprint`` once.  Under a key with at most
    ``crowded`` fingerprints all of them are compared.  Under a more crowded
    one (thousands of near copies of one text) the other half is indexed in
    turn, with one bit left out, or two where the first halves are equal:
    then at most four fingerprints share a key, so the work stays in
    proportion to the rows and no link is lost.
    """
    masks = F.array(*(F.lit(_signed(mask)) for mask in KEY_MASKS))
    index = distinct.select("fingerprint", F.posexplode(masks).alias("slot", "mask"))
    index = index.select("slot", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("part"), "fingerprint")
    sizes = F.expr("count(*) over (partition by slot, part)")
    met = stored(index.withColumn("size", sizes).where("size > 1"), "simhash-keys")

    few = met.where(F.col("size") <= crowded)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE
    pairs = (few.select("slot", "part", F.col("fingerprint").alias("a"))
             .join(few.select("slot", "part", F.col("fingerprint").alias("b")), ["slot", "part"])
             .where((F.col("a") < F.col("b")) & near).select("a", "b"))

    def refined(slots: range, wildcards: int) -> DataFrame:
        """Crowded keys of one half with ``wildcards`` bits of the other left out."""
        half = HALVES[0] if slots.start >= 32 else HALVES[1]
        bits = [1 << bit for bit in range(64) if half >> bit & 1]
        masks = F.array(*(F.lit(_signed(half & ~sum(chosen))) for chosen in combinations(bits, wildcards)))
        rows = met.where((F.col("size") > crowded) & F.col("slot").between(slots.start, slots.stop - 1))
        # Two bits of the other half may differ only where this half is equal.
        own = F.lit(_signed(HALVES[0] + HALVES[1] - half))
        part = F.col("fingerprint").bitwiseAND(own) if wildcards == 2 else F.col("part")
        rows = rows.select("slot", part.alias("part"), "fingerprint", F.posexplode(masks).alias("second", "mask"))
        return rows.select("slot", "part", (F.col("second") + wildcards * 1000).alias("second"), F.col("fingerprint").bitwiseAND(F.col("mask")).alias("rest"),
                           "fingerprint")

    fine = (refined(range(0, 32), 1).union(refined(range(32, 64), 1))
            .union(refined(range(0, 1), 2)).union(refined(range(32, 33), 2)))
    stars = (fine.groupBy("slot", "part", "second", "rest").agg(F.collect_set("fingerprint").alias("group"))
             .where(F.size("group") > 1)
             .select(F.array_min("group").alias("a"), F.explode("group").alias("b")).where("a < b"))
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most two bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  One row per input row: texts that are null,
    empty or without words share fingerprint 0, repeated rows share a
    component, a null ``doc_id`` counts as larger than all others, and an
    empty table gives an empty result.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle), "simhash-fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    groups = connected_components(fingerprint_links(first.select("fingerprint")))
    linked = groups.join(first, groups["node"] == first["fingerprint"]).select("node", "component", "first")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = linked.join(smallest, "component").select(F.col("node").alias("fingerprint"), "smallest")
    classes = first.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest
    ``doc_id``, or any one where no row of the group has one.

    All columns stay.  Rows are grouped by their texts alone, so rows that share
    or lack a ``doc_id`` but differ in text all stay.
    """
    rows = with_row_keys(docs, "simhash-rows")
    groups = near_duplicates(rows.withColumn("doc_id", F.col(ROW_KEY)), shingle)
    groups = groups.select(F.col("doc_id").alias(ROW_KEY), "component_id")
    doc_id = F.col("doc_id").cast("long")
    first = F.min(F.struct(doc_id.isNull().alias("missing"), doc_id.alias("doc_id"), F.col(ROW_KEY))).alias("first")
    kept = groups.join(rows.select(ROW_KEY, "doc_id"), ROW_KEY).groupBy("component_id").agg(first)
    return rows.join(kept.select(f"first.{ROW_KEY}"), ROW_KEY, "left_semi").drop(ROW_KEY)
