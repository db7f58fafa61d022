"""Benchmark decontamination by spaced-seed hashing.

A seed is a fixed mask laid over consecutive words; words under its gaps may
differ.  Seeds of the documents are joined to those of the benchmark items, and
around each hit the aligned words are compared, so a passage is recognised with
some of its words replaced.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datataller.session import ship_package

from .common import BitFilter, mix, stored, task_base, text_slices, word_digests

# Word positions that count, of windows of up to ten words.  Wherever one of seven
# words is replaced, or two of ten, one of these still fits between them; so every
# overlap that counts has a seed.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 2, 3, 4, 6), (0, 1, 2, 3, 5, 6), (0, 1, 2, 4, 5, 6),
         (0, 1, 3, 4, 5, 6), (0, 2, 3, 4, 5, 6), (0, 1, 2, 5, 7, 8), (0, 1, 2, 4, 7, 9))
MIN_WORDS = 13
SAME_PERCENT = 80
# Signs beyond ASCII that are neither letters nor digits, such as curly quotes.
SIGNS = re.compile(r"[^\w\x00-\x7f]+")


def seed_keys(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all seeds within single texts and the word each one starts at."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    keys, starts = [], []
    for number, mask in enumerate(MASKS):
        count = len(words) - mask[-1]
        if count <= 0:
            continue
        key = np.full(count, number, dtype=np.uint64)
        for place in mask:
            key = key * np.uint64(0x9E3779B97F4A7C15) + words[place:place + count]
        at = np.flatnonzero(np.arange(count) + mask[-1] < ends[:count])
        keys.append(mix(key[at]))
        starts.append(at)
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(keys), np.concatenate(starts)


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _seeded(rows: DataFrame, wanted: BitFilter | None) -> DataFrame:
    """Texts with their word digests and seeds: ``row``, ``id``, ``words`` and
    the lists ``keys`` and ``starts``; only texts with a ``wanted`` seed."""
    ship_package(rows.sparkSession)
    sent = rows.sparkSession.sparkContext.broadcast(wanted)  # of fixed size

    def compute(batches):
        number, keep = task_base(), sent.value
        for batch in text_slices(batches):
            words, offsets = word_digests([text if text is None or text.isascii() else SIGNS.sub(" ", text)
                                           for text in batch.column("text").to_pylist()])
            keys, starts = seed_keys(words, offsets)
            if keep is not None:
                passed = keep.passes(keys)
                keys, starts = keys[passed], starts[passed]
            text = np.searchsorted(offsets, starts, side="right") - 1
            order = np.argsort(text, kind="stable")
            keys, starts, text = keys[order], starts[order], text[order]
            edges = np.searchsorted(text, np.arange(batch.num_rows + 1))
            table = pa.RecordBatch.from_arrays(
                [pa.array(np.arange(number, number + batch.num_rows)), batch.column("id"),
                 _lists(words.view(np.int64), offsets), _lists(keys.view(np.int64), edges),
                 _lists((starts - offsets[text]).astype(np.int32), edges)],
                ["row", "id", "words", "keys", "starts"])
            number += batch.num_rows
            yield table.filter(pa.array(np.diff(edges) > 0))

    return rows.mapInArrow(compute, "row long, id long, words array<long>, keys array<long>, starts array<int>")


def _longest_stretch(same: np.ndarray) -> tuple[int, int, int]:
    """Longest stretch with 80% equal words: its start, length and equal words."""
    # A stretch has enough equal words where this sum does not fall from its start to its end.
    total = np.concatenate(([0], np.cumsum(np.where(same, 100 - SAME_PERCENT, -SAME_PERCENT))))
    starts = np.searchsorted(-np.minimum.accumulate(total), -total)
    lengths = np.arange(len(total)) - starts
    ends = np.flatnonzero(lengths == lengths.max())
    end = int(ends[np.argmax(total[ends] - total[starts[ends]])])
    start = int(starts[end])
    return start, end - start, int(same[start:end].sum())


def _longest_overlap(doc: np.ndarray, item: np.ndarray, shifts: np.ndarray) -> tuple[int, int, int]:
    """Length, equal words and first word in the document of the longest overlap,
    the item laid over the document at each of ``shifts``."""
    best, seen = (0, 0, 0), set()
    # Of equal overlaps the last one counts, so where the words under the item repeat
    # (as all do in a text of one word) the later place settles the earlier ones too.
    for shift in np.sort(shifts)[::-1].tolist():
        first, last = max(0, -shift), min(len(item), len(doc) - shift)
        aligned = doc[first + shift:last + shift]
        key = (first, aligned.tobytes())
        if key in seen:
            continue
        seen.add(key)
        start, length, same = _longest_stretch(aligned == item[first:last])
        best = max(best, (length, same, first + shift + start))
    return best


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``start`` (word of the document), ``length`` and
    ``same`` (equal words) of each document's longest overlap with each item.

    An overlap counts from 13 words on, or the whole item where it is shorter,
    with at least 80% of them equal.  Words are runs of letters and digits, case
    ignored.  Items under six words are never found, as chance would match
    them.  Null and empty texts match nothing; repeated rows give one result per
    ``doc_id``; a null ``doc_id`` or ``item_id`` stays null; other columns are
    ignored.
    """
    def named(rows: DataFrame, key: str) -> DataFrame:
        return rows.select(F.col(key).cast("long").alias("id"), F.col("text").cast("string").alias("text"))

    def seeds(rows: DataFrame, name: str) -> DataFrame:
        pair = F.explode(F.arrays_zip("keys", "starts")).alias("seed")
        return rows.select(F.col("row").alias(name), pair).select(
            name, F.col("seed.keys").alias("key"), F.col("seed.starts").alias(f"{name}_start"))

    items = stored(_seeded(named(benchmark, "item_id"), None), "benchmark-seeds")
    wanted = BitFilter.of(items.select(F.explode("keys").alias("key")), "key")
    texts = stored(_seeded(named(docs, "doc_id"), wanted), "document-seeds")
    shift = F.collect_set(F.col("doc_start") - F.col("item_start")).alias("shifts")
    # One row for a document and an item, however often the item's words repeat in it.
    hits = seeds(texts, "doc").join(seeds(items, "item"), "key").groupBy("doc", "item").agg(shift)
    hits = (hits.join(texts.select(F.col("row").alias("doc"), F.col("id").alias("doc_id"), F.col("words").alias("a")), "doc")
            .join(items.select(F.col("row").alias("item"), F.col("id").alias("item_id"), F.col("words").alias("b")), "item")
            .select("doc_id", "item_id", "shifts", "a", "b"))

    def verify(batches):
        for batch in batches:
            found = []
            for at, columns in enumerate(zip(*(batch.column(name) for name in ("a", "b", "shifts")))):
                doc, item, shifts = (column.values.to_numpy() for column in columns)
                length, same, start = _longest_overlap(doc, item, shifts)
                if length >= min(MIN_WORDS, len(item)):
                    found.append((at, start, length, same))
            at, *values = zip(*found) if found else ((), (), (), ())
            part = batch.select(["doc_id", "item_id"]).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(v, pa.int64()) for v in values)],
                                             ["doc_id", "item_id", "start", "length", "same"])

    checked = hits.mapInArrow(verify, "doc_id long, item_id long, start long, length long, same long")
    best = F.max(F.struct("length", "same", "start")).alias("best")
    return checked.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.start", "best.length", "best.same")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any overlap with the benchmark, all columns kept.  Each
    row is judged by itself, whatever its ``doc_id``: equal texts mean an equal
    verdict, so contaminated rows are found again by a 64-bit digest of the text."""
    digest = F.xxhash64(F.col("text").cast("string"))
    found = benchmark_overlaps(docs.select(digest.alias("doc_id"), "text"), benchmark)
    found = found.select(F.col("doc_id").alias("found")).distinct()
    return docs.join(found, digest == found["found"], "left_anti")
