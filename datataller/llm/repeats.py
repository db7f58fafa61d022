"""Removal of long repeated passages with a logarithmic family of suffix arrays.

A suffix array brings equal passages together by sorting all suffixes.  Here only
suffixes at anchors are kept: in every window of 100 bytes the 32-byte string with
the smallest hash is the anchor, so equal windows have equal anchors wherever they
stand.  The windows that share an anchor form a section, and the array of a batch
is its sections sorted by the digests of anchor and content.

A new batch is merged by these digests with the arrays of earlier batches.  Where
whole sections repeat, all their windows do; where only an anchor repeats (at the
edges of a copied passage) the single windows are compared.  Arrays of equal size
are merged into one of twice the size, so an index of n batches has at most
log2(n) + 1 levels.

There is a section for about every 32 bytes of text, too many for a row each.  A
row holds a sorted piece of an array, each column the bytes of its numbers.  Spark
deals pieces to groups by ranges of a digest, and numpy merges a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from datataller.session import ship_package

from .common import Scratch, mix, stored, text_slices

LENGTH = 100
ANCHOR = 32
SLICE_BYTES = 1 << 18
# Sections that are sorted at a time, and that a group has on average.
PIECE = 1 << 18
GROUP = 1 << 18
# Different sections of one anchor that a piece sends to the anchor's group; where there
# are more, the rest need no group to know that their windows must be compared.
COMMON = 64

_BASE = 0x9E3779B97F4A7C15
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
NUMBERS = {"anchor": np.uint64, "section": np.uint64, "doc": np.int64, "place": np.int64, "start": np.int64,
           "windows": np.int32}
SECTIONS = "anchor binary, section binary, doc binary, place binary, windows binary, n int"
PASSAGES = "anchor binary, doc binary, place binary, windows binary, n int"


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    pair = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(count, base, dtype=np.uint64)
        factors[0] = 1
        pair.append(np.multiply.accumulate(factors))
    return pair[0], pair[1]


class Digests:
    """64-bit digests of any stretches of a byte string, each in constant time."""

    def __init__(self, raw: np.ndarray):
        powers, self.inverse = _powers(1 << max(19, len(raw).bit_length()))
        self.sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[raw] * powers[:len(raw)], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts])


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column as one array, and their offsets in it."""
    _, offsets, values = column.buffers()
    edges = np.frombuffer(offsets, dtype=np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(values, dtype=np.uint8)[edges[0]:edges[-1]] if values else np.empty(0, np.uint8)
    return raw, edges - edges[0]


def sections(raw: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sections of all texts between ``edges``: text number, first window, number
    of windows, digest of the anchor, digest of the section."""
    count = len(raw) - LENGTH + 1
    if count <= 0:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    digests = Digests(raw)
    places = np.arange(len(raw) - ANCHOR + 1)
    anchors = mix((digests.sums[ANCHOR:] - digests.sums[:-ANCHOR]) * digests.inverse[:len(places)])
    # Smallest hash of each window, the leftmost of equals: minima over 2, 4, ... places.
    least, width, wanted = (anchors & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64), 1, LENGTH - ANCHOR + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))[:count]
    inside = np.flatnonzero(np.arange(count) + LENGTH <= edges[1:][text])
    chosen, text = chosen[inside], text[inside]
    first = np.flatnonzero(np.append(True, (np.diff(chosen) != 0) | (np.diff(text) != 0))[:len(inside)])
    starts, windows = inside[first], np.diff(np.append(first, len(inside)))
    place = (chosen[first] - starts).astype(np.uint64)
    content = digests.of(starts, windows + LENGTH - 1)
    section = mix(content + (place * np.uint64(128) + windows.astype(np.uint64)) * np.uint64(_BASE))
    # The smallest hashes lie close together; mixed again, they can be dealt by ranges.
    return text[first], starts - edges[text[first]], windows, mix(anchors[chosen[first]]), section


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, its order ``doc``, ``twin`` (tells rows with one ``doc_id``
    apart) and the text's ``bytes``."""
    raw = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), raw.alias("bytes")).select(
        "doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), F.crc32("bytes").alias("twin"), "bytes")


def _cut(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between every two ``edges`` as a binary value."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _pieces(numbers: dict[str, np.ndarray], edges: np.ndarray | None = None, **others: np.ndarray) -> pa.RecordBatch:
    """A row for the numbers between every two ``edges`` (one row without them), with
    their count ``n`` and the values of ``others``, which are one for each row."""
    edges = np.array([0, len(next(iter(numbers.values())))]) if edges is None else edges
    columns = {name: _cut(values.astype(NUMBERS[name], copy=False), edges) for name, values in numbers.items()}
    columns["n"] = pa.array(np.diff(edges).astype(np.int32))
    return pa.RecordBatch.from_pydict(columns | {k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in others.items()})


def _column(rows: pa.RecordBatch | pa.Table, name: str) -> pa.Array:
    found = rows.column(name)
    return found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found


def _numbers(rows: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """The numbers in all pieces, one after another."""
    return [_bytes_of(_column(rows, name))[0].view(NUMBERS[name]) for name in names]


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Whether any of the keys differs from the one before; true for the first."""
    found = np.ones(len(keys[0]), dtype=bool)
    if len(found):
        found[1:] = reduce(np.logical_or, (key[1:] != key[:-1] for key in keys))
    return found


def _leaders(first: np.ndarray) -> np.ndarray:
    """For each place the last one before it, or itself, at which ``first`` is true."""
    return np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))


def _range_of(digests: np.ndarray, groups: int) -> np.ndarray:
    """Which of so many equal ranges a digest lies in."""
    return ((digests >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int32)


def _dealt(numbers: dict[str, np.ndarray], group: np.ndarray, **others) -> pa.RecordBatch:
    """A piece for each group; ``others`` are the same in all of them."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    first = np.flatnonzero(_changes(group))
    return _pieces({name: values[order] for name, values in numbers.items()}, np.append(first, len(group)),
                   group=group[first], **{name: np.full(len(first), value) for name, value in others.items()})


def _groups_for(*tables: DataFrame, weight: int = 1) -> int:
    """Number of groups for all numbers in the pieces of ``tables``, each with so much ``weight``."""
    return 1 + weight * sum(table.agg(F.sum("n")).first()[0] or 0 for table in tables) // GROUP


def _each(pieces: DataFrame, deal: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``deal`` makes of every single piece."""
    names = StructType.fromDDL(schema).names

    def compute(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                yield from (found.select(names) for found in deal(batch.slice(row, 1)) if found.num_rows)

    return pieces.mapInArrow(compute, schema)


def _merged(dealt: DataFrame, merge: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``merge`` makes of all pieces of a group."""
    names = StructType.fromDDL(schema).names
    return dealt.groupBy("group").applyInArrow(lambda group: pa.Table.from_batches([merge(group)]).select(names), schema)


def _sections_of(texts: DataFrame) -> DataFrame:
    """The sections of all texts in sorted pieces, ``place`` holding the twin number and the start."""
    ship_package(texts.sparkSession)

    def piece(parts):
        return _sorted(*(np.concatenate(column) for column in zip(*parts)))

    def compute(batches):
        parts, size = [], 0
        for batch in text_slices(batches, "bytes", SLICE_BYTES):
            text, starts, windows, anchor, section = sections(*_bytes_of(batch.column("bytes")))
            docs, twins = (np.asarray(batch.column(name))[text] for name in ("doc", "twin"))
            parts.append((anchor, section, docs, (twins << 31) + starts, windows.astype(np.int32)))
            size += len(text)
            if size >= PIECE:
                yield piece(parts)
                parts, size = [], 0
        if size:
            yield piece(parts)

    return texts.select("doc", "twin", "bytes").mapInArrow(compute, SECTIONS)


def _sorted(anchor: np.ndarray, section: np.ndarray, doc: np.ndarray, place: np.ndarray, windows: np.ndarray,
            once: bool = False) -> pa.RecordBatch:
    """A piece in the order of its digests, equal sections by position; ``once``: only the first of them."""
    order = np.lexsort((place, doc, section, anchor))
    if once:
        order = order[_changes(anchor[order], section[order])]
    names = ("anchor", "section", "doc", "place", "windows")
    return _pieces({name: values[order] for name, values in zip(names, (anchor, section, doc, place, windows))})


def _level_of(parts: list[DataFrame]) -> DataFrame:
    """One array of all sections in ``parts``, each content once, where it stands first."""
    groups, names = _groups_for(*parts), ("anchor", "section", "doc", "place", "windows")

    def deal(piece):
        numbers = _numbers(piece, *names)
        first = _changes(numbers[0], numbers[1])
        numbers = {name: values[first] for name, values in zip(names, numbers)}
        return [_dealt(numbers, _range_of(numbers["section"], groups))]

    return _merged(_each(reduce(DataFrame.union, parts), deal, SECTIONS + ", group int"),
                   lambda group: _sorted(*_numbers(group, *names), once=True), SECTIONS)


def _compared(new: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Pieces of two kinds: sections of ``new`` that are ``repeated`` as a whole, and
    sections of both that share only their anchor with others."""
    groups, names = _groups_for(new, *levels), ("anchor", "section", "doc", "place", "windows")
    every = reduce(DataFrame.union, (level.withColumn("new", F.lit(False)) for level in levels),
                   new.withColumn("new", F.lit(True)))

    def deal(piece):
        numbers = dict(zip(names, _numbers(piece, *names)))
        anchor, section, doc, place, _ = numbers.values()
        first = _changes(anchor, section)
        leader = _leaders(first)
        copies = (doc != doc[leader]) | (place != place[leader])  # equal rows are one document
        rank = np.cumsum(first)
        common = first & (rank - rank[_leaders(_changes(anchor))] >= COMMON)
        is_new = piece.column("new")[0].as_py()
        for chosen, kind in ((first & ~common, "new" if is_new else "old"), (copies, "repeated"), (common, "common")):
            part = {name: values[chosen] for name, values in numbers.items()}
            # What is settled may go to any group.
            yield _dealt(part, _range_of(part["anchor" if kind in ("new", "old") else "section"], groups), kind=kind)

    def merge(group):
        numbers = _numbers(group, *names)
        kinds, sizes = np.asarray(_column(group, "kind").to_pylist()), np.asarray(_column(group, "n"))
        new, old, repeated, common = (np.repeat(kinds == kind, sizes) for kind in ("new", "old", "repeated", "common"))
        own = np.flatnonzero(new | old)
        order = own[np.lexsort([numbers[k][own] for k in (3, 2, 1, 0)])]
        anchor, section, doc, place = (values[order] for values in numbers[:4])
        new, first = new[order], _changes(anchor, section)
        leader = _leaders(first)
        copies = order[((doc != doc[leader]) | (place != place[leader])) & new]
        # Anchors with several contents, one of them new or more of them elsewhere.
        start = np.flatnonzero(_changes(anchor))
        contents, fresh = (np.add.reduceat(x.astype(np.int64), start) if len(start) else start for x in (first, first & new))
        wanted = np.repeat((contents > 1) & ((fresh > 0) | (contents >= COMMON)), np.diff(np.append(start, len(order))))
        repeated = np.append(copies, np.flatnonzero(repeated))
        differing = np.append(order[first & wanted], np.flatnonzero(common))
        chosen = np.append(repeated, differing)
        return _pieces({name: values[chosen] for name, values in zip(names, numbers) if name != "section"},
                       np.array([0, len(repeated), len(chosen)]), repeated=np.array([True, False]))

    return _merged(_each(every, deal, SECTIONS + ", group int, kind string"), merge, PASSAGES + ", repeated boolean")


def _by_text(passages: DataFrame, join: bool) -> DataFrame:
    """One row for each text (``doc`` and ``twin``) with all its passages in order,
    those that follow on each other as one if ``join`` is set."""
    groups, names = _groups_for(passages), ("anchor", "doc", "place", "windows")

    def deal(piece):
        numbers = dict(zip(names, _numbers(piece, *names)))
        text = numbers["doc"].astype(np.uint64) * np.uint64(_BASE) + (numbers["place"] >> 31).astype(np.uint64)
        return [_dealt(numbers, _range_of(mix(text), groups))]

    def merge(group):
        anchor, doc, place, windows = _numbers(group, *names)
        order = np.lexsort((place, doc))
        anchor, doc, place, windows = anchor[order], doc[order], place[order], windows[order].astype(np.int64)
        twin = place >> 31
        if join:
            kept = _changes(doc, twin)
            kept[1:] |= place[1:] != place[:-1] + windows[:-1]
            kept = np.flatnonzero(kept)
            windows = np.add.reduceat(windows, kept) if len(kept) else windows
            anchor, doc, place, twin = anchor[kept], doc[kept], place[kept], twin[kept]
        first = np.flatnonzero(_changes(doc, twin))
        return _pieces({"anchor": anchor, "start": place & ((1 << 31) - 1), "windows": windows}, np.append(first, len(doc)),
                       doc=doc[first], twin=twin[first])

    return _merged(_each(passages.select(*names, "n"), deal, PASSAGES + ", group int"), merge,
                   "doc long, twin long, anchor binary, start binary, windows binary, n int")


def _windows_at(raw: np.ndarray, starts: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Digests of so many windows from each of ``starts``, which ascend; computed in
    slices, as sums over all bytes would take many times their memory."""
    found, cuts = [np.empty(0, np.uint64)], np.flatnonzero(_changes(starts // SLICE_BYTES))
    for low, high in zip(cuts, np.append(cuts[1:], len(starts))):
        base, count = starts[low], windows[low:high]
        at = np.repeat(starts[low:high] - base - np.cumsum(count) + count, count) + np.arange(count.sum())
        found.append(Digests(raw[base:starts[high - 1] + windows[high - 1] + LENGTH - 1]).of(at, LENGTH))
    return np.concatenate(found)


def _later_windows(texts: DataFrame, differing: DataFrame) -> DataFrame:
    """Runs of windows in the ``differing`` sections of ``texts`` that stand in another
    of them before.  Only sections with the same anchor can share windows, so the bytes
    of each section go to the group of its anchor."""
    groups, scratch = _groups_for(differing, weight=8), Scratch()
    lists = scratch.store(_by_text(differing, join=False), "sections-to-compare")

    def contents(batches):
        for batch in text_slices(batches, "bytes", 8 * SLICE_BYTES):
            raw, edges = _bytes_of(batch.column("bytes"))
            anchor, start, windows = _numbers(batch, "anchor", "start", "windows")
            text = np.repeat(np.arange(batch.num_rows), np.asarray(batch.column("n")))
            doc, twin = (np.asarray(batch.column(name))[text] for name in ("doc", "twin"))
            group = _range_of(anchor, groups)
            order = np.argsort(group, kind="stable")
            sizes = windows[order].astype(np.int64) + LENGTH - 1
            ends = np.cumsum(sizes)
            at = np.repeat((edges[text] + start)[order] - ends + sizes, sizes) + np.arange(sizes.sum())
            first = np.flatnonzero(_changes(group[order]))
            cuts = np.append(first, len(order))
            found = _pieces({"doc": doc[order], "place": ((twin << 31) + start)[order], "windows": windows[order]}, cuts,
                            group=group[order][first], content=_cut(raw[at], np.append(0, ends)[cuts]))
            yield found.select(["group", "doc", "place", "windows", "content"])

    def merge(group):
        doc, place, windows = _numbers(group, "doc", "place", "windows")
        windows = windows.astype(np.int64)
        sizes = windows + LENGTH - 1
        digests = _windows_at(_bytes_of(_column(group, "content"))[0], np.cumsum(sizes) - sizes, windows)
        order = np.lexsort((place, doc))
        order = order[_changes(doc[order], place[order])]
        starts, windows = (np.cumsum(windows) - windows)[order], windows[order]
        ends = np.cumsum(windows)
        step = np.arange(windows.sum()) - np.repeat(ends - windows, windows)
        digests = digests[np.repeat(starts, windows) + step]
        later = np.zeros(len(digests), dtype=bool)
        parts = 1 + len(digests) // (16 * GROUP)  # bounds what is sorted at a time
        for part in range(parts):
            own = np.flatnonzero(digests % np.uint64(parts) == part) if parts > 1 else np.arange(len(digests))
            own = own[np.argsort(digests[own], kind="stable")]
            later[own[~_changes(digests[own])]] = True
        row = np.repeat(order, windows)
        edge = _changes(row, later)
        first = np.flatnonzero(edge & later)
        changes = np.append(np.flatnonzero(edge), len(later))
        runs = changes[np.searchsorted(changes, first) + 1] - first
        return _pieces({"anchor": np.zeros(len(first)), "doc": doc[row[first]], "place": place[row[first]] + step[first],
                        "windows": runs})

    joined = texts.join(lists, ["doc", "twin"]).select("doc", "twin", "bytes", "anchor", "start", "windows", "n")
    dealt = joined.mapInArrow(contents, "group int, doc binary, place binary, windows binary, content binary")
    found = stored(_merged(dealt, merge, PASSAGES), "later-windows")
    scratch.drop(lists)
    return found


class PassageIndex:
    """Remembers all passages of the batches added so far.

    Batches must come in the order of their documents: of equal passages the one
    in the smaller ``doc_id``, or earlier in the same document, stays.
    """

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []  # batches in the level, its sections
        self.texts: DataFrame | None = None
        self.last: tuple[DataFrame, DataFrame] | None = None  # texts of the last batch, its sections
        self.scratch = Scratch()

    def _settle(self) -> None:
        """Turns the last batch into a level and merges levels of equal size."""
        if self.last is None:
            return
        texts, level = self.last
        size, merged = 1, [level]
        self.texts = texts if self.texts is None else self.texts.union(texts)
        while self.levels and self.levels[-1][0] == size:
            merged.append(self.levels.pop()[1])
            size *= 2
        level = self.scratch.store(_level_of(merged), "passage-level")
        self.scratch.drop(*merged)
        self.levels.append((size, level))
        self.last = None

    def add(self, docs: DataFrame, remember: bool = True) -> DataFrame:
        """Adds a batch and returns its documents without repeated passages:
        ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary).

        Every byte goes that lies in a 100-byte string which also starts earlier,
        in this batch or one before.  Null text counts as empty, and texts under 100
        bytes stay whole.  Rows that share a ``doc_id`` are ordered by checksum,
        and wholly equal rows are one document; a null ``doc_id`` comes last.

        Without ``remember``, later batches are not compared with this one, and its
        sections are deleted as soon as they have been looked up.
        """
        self._settle()
        texts = _keyed(docs)
        new = self.scratch.store(_sections_of(texts), "passage-sections")
        found = self.scratch.store(_compared(new, [level for _, level in self.levels]), "compared-sections")
        if remember:
            self.last = texts, new
        else:
            self.scratch.drop(new)
        every = texts if self.texts is None else self.texts.union(texts)
        later = _later_windows(every.select("doc", "twin", "bytes"), found.where("not repeated").drop("repeated"))
        removed = stored(_by_text(found.where("repeated").drop("repeated").union(later), join=True), "passages-to-remove")
        self.scratch.drop(found)
        return _without(texts, removed)


def _without(texts: DataFrame, removed: DataFrame) -> DataFrame:
    """``texts`` without the bytes of the ``removed`` windows."""
    joined = texts.join(removed, ["doc", "twin"], "left").select(
        "doc_id", "bytes", "start", "windows", F.coalesce("n", F.lit(0)).alias("n"))

    def compute(batches):
        for batch in text_slices(batches, "bytes", SLICE_BYTES):
            raw, edges = _bytes_of(batch.column("bytes"))
            start, windows = _numbers(batch, "start", "windows")
            start = start + np.repeat(edges[:-1], np.asarray(batch.column("n")))
            change = np.zeros(len(raw) + 1, dtype=np.int32)
            np.add.at(change, start, 1)
            np.add.at(change, start + windows + LENGTH - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            begins = _changes(gone)
            begins[edges[edges < len(raw)]] = True  # spans end with their text
            removed, spans = (np.append(0, np.cumsum(x))[edges] for x in (gone, begins & gone))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(np.diff(x)) for x in (edges, removed, spans)), _cut(raw[~gone], edges - removed)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(compute, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame, batches: int) -> DataFrame:
    """All of ``docs`` without repeated passages, as :meth:`PassageIndex.add` returns them.

    The table is added to a new index in ``batches`` ranges of ``doc_id`` with about as
    many rows each, so that intermediate tables are only as large as a batch needs them.
    """
    shares = F.array(*(F.lit(k / batches) for k in range(1, batches)))
    edges = docs.select(F.percentile_approx("doc_id", shares)).first()[0] if batches > 1 else None
    edges = sorted(set(edges or []))
    index, parts = PassageIndex(), []
    for low, high in zip([None, *edges], [*edges, None]):
        above = F.lit(True) if low is None else F.col("doc_id") > low
        parts.append(index.add(docs.where(above & (F.col("doc_id") <= high) if high is not None
                                          else above | F.col("doc_id").isNull()), remember=high is not None))
    index.scratch.drop(*(level for _, level in index.levels))
    return reduce(DataFrame.union, parts)
