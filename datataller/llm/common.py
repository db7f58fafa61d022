"""Helpers shared by the operators: stored intermediate tables, text slices of
Arrow batches, word digests and a filter of fixed size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datataller.session import Scratch

SLICE_BYTES = 2 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    It cuts the lineage: lost executors cost one stage, not the whole chain,
    and later passes read the stored rows instead of computing them again.
    """
    return Scratch().store(df, name)


ROW_KEY = "_row_key"


def with_row_keys(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a unique number per row, stored so that it never changes:
    ``doc_id`` may be null or repeated."""
    return stored(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), name)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about ``limit`` bytes of text
    (at least one row), which bounds the memory of what is computed from it."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        part = np.cumsum(np.asarray(sizes, dtype=np.int64)) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def task_base() -> int:
    """First of the row numbers that belong to this task alone."""
    context = TaskContext.get()
    return (context.partitionId() if context else 0) << 33


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


# One random 64-bit value for each (position in the word modulo 32, byte).
_BYTE_VALUES = mix(np.arange(1, 32 * 256 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
# ASCII letters and digits and every byte of a non-ASCII character.
_WORD_BYTE = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def word_digests(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit digests of the lower-cased words of all texts, one after another,
    and the offsets at which each text's words start (one more than texts)."""
    encoded = [t.lower().encode() if t else b"" for t in texts]
    joined = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
    inside = _WORD_BYTE[joined]
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(before & ~inside)
    text_ends = np.cumsum([len(b) + 1 for b in encoded])
    offsets = np.concatenate(([0], np.searchsorted(starts, text_ends)))
    if not len(starts):
        return np.empty(0, dtype=np.uint64), offsets
    lengths = ends - starts
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = (np.arange(lengths.sum()) - np.repeat(first, lengths)) & 31
    values = _BYTE_VALUES[(place << 8) | joined[inside]]
    return mix(np.add.reduceat(values, first)), offsets


class BitFilter:
    """Set of 64-bit keys in a bitmap of ``2**bits`` bits, for sending ahead of a join.

    It has no false negatives.  The more keys, the more others pass; the join
    that follows removes them, so results never depend on the filter.
    """

    MOST_BITS = 28  # 32 MB, however many keys there are

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def bits_for(cls, keys: int) -> int:
        """Size at which about one other key in 50 passes, up to the largest size."""
        return min(max((12 * keys).bit_length(), 16), cls.MOST_BITS)

    @classmethod
    def of(cls, keys: DataFrame, column: str, bits: int = 25) -> "BitFilter":
        """Filter of the non-null long values in ``column``.  At most ``2**(bits - 6)``
        words reach the driver, whatever the number of keys."""
        slots = F.explode(F.array(*(
            F.shiftrightunsigned(F.col(column), shift).bitwiseAND(F.lit((1 << bits) - 1))
            for shift in (0, 32))))
        words = (keys.where(F.col(column).isNotNull()).select(slots.alias("slot"))
                 .groupBy(F.shiftright("slot", 6).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")))
        found = words.toArrow()
        table = np.zeros(1 << (bits - 6), dtype=np.uint64)
        table[np.asarray(found["word"], dtype=np.int64)] = np.asarray(found["bits"], dtype=np.int64).view(np.uint64)
        return cls(table)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Whether each 64-bit key may be in the set."""
        keys = keys.view(np.uint64)
        found = np.ones(len(keys), dtype=bool)
        for shift in (0, 32):
            slot = (keys >> np.uint64(shift)) & np.uint64(64 * len(self.words) - 1)
            bit = self.words[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))
            found &= (bit & np.uint64(1)).astype(bool)
        return found
