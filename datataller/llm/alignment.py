"""Alignment of two tokenizers' tokens over the same text.

Both token sequences are laid over the text's bytes.  Offsets where tokens of both
end cut them into groups, the smallest stretches that both spell completely.

A byte range of a text gives a *fragment*: an open head (the rest of a word that began
earlier), closed groups and an open tail.  Joining neighbours closes the groups
between them, and it does not matter which neighbours are joined first.  So very
long texts are cut into ranges that different tasks tokenize, and a tree of small
groups of fragments puts them together.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datataller.session import ship_package

from .common import stored, task_base, text_slices
from .packing import SPLIT_PATTERN, ranks_of

RANGE_BYTES = 1 << 16
FAN_IN = 8
SLICE_BYTES = 1 << 20
# Only pairs with more than one in so many links are broadcast, so there are fewer than that.
FREQUENT = 1 << 19
CACHED_UNITS = 400_000
# Both tokenizers end a token between a visible character and a space.  A text's last
# character is no unit of its own, so that every unit has something after its space.
UNIT = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
SAFE_CUT = re.compile(rb"(?<=[!-~]) (?=.)", re.DOTALL)
NO_LINKS = np.empty(0, np.int64), np.empty(0, np.int64)
LINKS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())]))
OPEN = pa.list_(pa.struct([("side", pa.int32()), ("id", pa.int32()), ("end", pa.int64())]))
FRAGMENT = pa.schema([("text_key", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("exact", pa.bool_()),
                      ("cut", pa.bool_()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                      ("groups", pa.string()), ("links", LINKS), ("head", OPEN), ("tail", OPEN)])
FRAGMENT_COLUMNS = ("text_key long, doc_id long, part long, exact boolean, cut boolean, n_a long, n_b long, "
                    "n_groups long, groups string, links array<struct<a int, b int, times int>>, "
                    "head array<struct<side int, id int, end long>>, tail array<struct<side int, id int, end long>>")


def read_tokenizers(byte_level_json: str, sentence_pieces: str) -> tuple[str, bytes]:
    """Contents of the two tokenizer files, checked for what this module relies on."""
    first, second = Path(byte_level_json).read_text(encoding="utf-8"), Path(sentence_pieces).read_bytes()
    rules = json.loads(first)
    if rules["normalizer"] or rules["pre_tokenizer"]["type"] != "ByteLevel" or not rules["pre_tokenizer"]["use_regex"]:
        raise ValueError(f"{byte_level_json} is no byte-level tokenizer that splits at spaces")
    if any("▁" in piece.lstrip("▁") for piece in _pieces(_sentence_pieces(second))):
        raise ValueError(f"{sentence_pieces} has pieces that reach over a space")
    return first, second


def _sentence_pieces(model: bytes):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_proto=model)


def _pieces(processor) -> list[str]:
    return [processor.id_to_piece(i) for i in range(processor.get_piece_size())]


class UnitCodes(dict):
    """Numbers units in the order in which they are first looked up."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, unit: str) -> int:
        self[unit] = code = len(self)
        self.new.append(unit)
        return code


class Overlay:
    """Two spellings of the same bytes, laid over each other.

    ``common``: where tokens of both end; ``a_group`` and ``b_group``: the group of
    each token; ``text``: all ids, group by group, each followed by its separator.  Every stretch between neighbouring ends lies in one token of each
    side, and no two stretches lie in the same two: ``pairs`` has these overlapping
    tokens (as ``a << 32 | b``), ``pair_ends`` where the stretches end.
    """

    def __init__(self, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray):
        ends = np.concatenate((a_ends, b_ends))
        order = np.argsort(ends, kind="stable")  # merges two sorted runs; a's token comes before b's
        ends, of_a = ends[order], order < len(a)
        twice = np.append(ends[1:] == ends[:-1], False)[:len(ends)]
        after_twin = np.concatenate(([False], twice[:-1]))[:len(ends)]
        group = np.cumsum(twice) - (twice | after_twin)
        self.common, self.a_group, self.b_group = ends[twice], group[of_a], group[~of_a]
        seen_a = np.cumsum(of_a)
        in_a, in_b = seen_a - (of_a | after_twin), np.arange(1, len(ends) + 1) - seen_a - ~of_a
        self.pairs, self.pair_ends = a[in_a[~twice]] << 32 | b[in_b[~twice]], ends[~twice]
        self.text = np.empty(len(ends), object)
        sizes_a, sizes_b = (np.cumsum(np.bincount(g)) for g in (self.a_group, self.b_group))
        for ids, own, before, more, last in ((a, self.a_group, np.concatenate(([0], sizes_b)), ",", "|"),
                                             (b, self.b_group, sizes_a, ",", ";")):
            marks = np.where(np.append(own[1:] != own[:-1], True), last, more).tolist()
            self.text[np.arange(len(ids)) + before[own]] = [f"{i}{mark}" for i, mark in zip(ids.tolist(), marks)]


class Aligner:
    """Both tokenizers and a bounded cache of the units that they were laid over."""

    def __init__(self, byte_level: str, sentence_pieces: bytes):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.first, self.second = Tokenizer.from_str(byte_level), _sentence_pieces(sentence_pieces)
        # The same vocabulary in a library that is faster with ordinary words.
        self.fast = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks_of(byte_level), special_tokens={})
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
        names = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        # Bytes of each id of both tokenizers.
        self.spelled = [[bytes(byte_of.get(c, 0) for c in name) for name in names],
                        [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(_pieces(self.second))]]
        self.sizes = [np.array([len(b) for b in spelled], np.int64) for spelled in self.spelled]
        self.forget()

    def forget(self) -> None:
        self.codes, self.texts = UnitCodes(), []
        # By unit: bytes, tokens of both sides, groups, links, and whether both spell it exactly.
        self.figures = np.empty((0, 6), np.int64)
        self.pairs = np.empty(0, np.int64)

    def tokens(self, units: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        return ([self.fast.encode_ordinary(unit) if len(unit) < 1000 else
                 self.first.encode(unit, add_special_tokens=False).ids for unit in units],
                self.second.encode([unit[1:] for unit in units], num_threads=1))  # it adds the space

    def learn(self, units: list[str]) -> None:
        """Aligns units that were not met before."""
        raw, sides = [unit.encode() for unit in units], self.tokens(units)
        exact = [all(b"".join(map(spelled.__getitem__, ids)) == unit for spelled, ids in zip(self.spelled, pair))
                 for unit, *pair in zip(raw, *sides)]
        figures = np.zeros((len(units), 6), np.int64)
        figures[:, 0], figures[:, 5] = [len(unit) for unit in raw], exact
        good = np.flatnonzero(exact)
        texts = [""] * len(units)
        if len(good):
            flat = [np.array([i for unit in good for i in side[unit]], np.int64) for side in sides]
            ends = [np.cumsum(sizes[ids]) for sizes, ids in zip(self.sizes, flat)]
            laid = Overlay(flat[0], ends[0], flat[1], ends[1])
            unit_ends = np.cumsum(figures[good, 0])
            for column, values in enumerate((*ends, laid.common, laid.pair_ends), 1):
                figures[good, column] = np.diff(np.searchsorted(values, unit_ends, "right"), prepend=0)
            at = 0
            for unit, end in zip(good.tolist(), np.cumsum(figures[good, 1] + figures[good, 2]).tolist()):
                texts[unit] = "".join(laid.text[at:end])[:-1]
                at = end
            self.pairs = np.concatenate((self.pairs, laid.pairs))
        self.figures = np.concatenate((self.figures, figures))
        self.texts += texts

    def fragments(self, texts: list[str], ranges: list[tuple[int, int, int] | None]) -> list[dict]:
        """One fragment per text, which gets a space before it.

        ``ranges``: null for a whole document, else where the text starts in it (in
        bytes, with a space before the document), and the first and last byte of the
        document that count: a token belongs to the range in which it ends.
        """
        if len(self.codes) > CACHED_UNITS:
            self.forget()
        coded = [np.array(list(map(self.codes.__getitem__, UNIT.split(" " + text))), np.int64) for text in texts]
        if self.codes.new:
            self.learn(self.codes.new)
            self.codes.new = []
        begins = np.cumsum(self.figures[:, 4]) - self.figures[:, 4]
        found = []
        for text, codes, span in zip(texts, coded, ranges):
            fragment = {"exact": bool(self.figures[codes, 5].all()), "links": NO_LINKS, "cut": True, "head": [], "tail": []}
            found.append(fragment)
            if not fragment["exact"]:
                continue
            if span:
                codes = self.open_ends(" " + text, codes, span, fragment)
            _, n_a, n_b, n_groups, n_links, _ = self.figures[codes].sum(0).tolist()
            counts = self.figures[codes, 4]
            places = np.repeat(begins[codes] - np.cumsum(counts) + counts, counts) + np.arange(n_links)
            fragment |= {"n_a": n_a, "n_b": n_b, "n_groups": n_groups,
                         "groups": ";".join(map(self.texts.__getitem__, codes.tolist())),
                         "links": np.unique(self.pairs[places], return_counts=True)}
        return found

    def open_ends(self, text: str, codes: np.ndarray, span: tuple[int, int, int], fragment: dict) -> np.ndarray:
        """The units that lie in a range; tokens of those at its edges go to head and tail."""
        base, low, high = span
        ends = base + np.cumsum(self.figures[codes, 0])
        starts = ends - self.figures[codes, 0]
        fragment["cut"] = bool(((starts >= low) & (starts <= high) | (ends >= low) & (ends <= high)).any())
        data = text.encode()
        for at in np.flatnonzero((starts < low) & (ends > low) | (starts < high) & (ends > high)).tolist():
            part = "head" if starts[at] < low else "tail"
            for side, (ids,) in enumerate(self.tokens([data[starts[at] - base:ends[at] - base].decode()])):
                places = starts[at] + np.cumsum(self.sizes[side][ids])
                fragment[part] += [{"side": side, "id": i, "end": end} for i, end in zip(ids, places.tolist())
                                   if low < end <= high]
        return codes[(starts >= low) & (ends <= high)]


@lru_cache(1)
def _aligner(byte_level: str, sentence_pieces: bytes) -> Aligner:
    """Kept between the tasks of a Python worker, with the units that it knows."""
    return Aligner(byte_level, sentence_pieces)


def _links_array(links: list[tuple[np.ndarray, np.ndarray]]) -> pa.ListArray:
    pairs, times = (np.concatenate(column) for column in zip(*links))
    columns = [pa.array(values.astype(np.int32)) for values in (pairs >> 32, pairs & 0xFFFFFFFF, times)]
    ends = np.cumsum([0] + [len(found) for found, _ in links])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["a", "b", "times"]))


def _batch(fragments: list[dict]) -> pa.RecordBatch:
    columns = [_links_array([f["links"] for f in fragments]) if column.name == "links"
               else pa.array([f.get(column.name) for f in fragments], column.type) for column in FRAGMENT]
    return pa.RecordBatch.from_arrays(columns, schema=FRAGMENT)


def close_groups(tokens: list[dict]) -> tuple[str, np.ndarray, dict[str, int]]:
    """Text, links and sizes of the groups that these open tokens make."""
    sides = [[t for t in tokens if t["side"] == side] for side in (0, 1)]
    laid = Overlay(*(np.array([t[name] for t in side], np.int64) for side in sides for name in ("id", "end")))
    return "".join(laid.text)[:-1], laid.pairs, {"n_a": len(sides[0]), "n_b": len(sides[1]), "n_groups": len(laid.common)}


def join_fragments(table: pa.Table) -> pa.Table:
    """One fragment from neighbouring ones of the same text."""
    table = table.sort_by("part")
    rows = table.drop_columns("links").to_pylist()
    links = table["links"].combine_chunks().flatten()
    pairs = [links.field("a").to_numpy().astype(np.int64) << 32 | links.field("b").to_numpy()]
    times = [links.field("times").to_numpy()]
    whole = {**rows[0], "part": rows[0]["part"] // FAN_IN, "exact": all(row["exact"] for row in rows)}
    if whole["exact"]:
        groups = [whole["groups"]]
        for row in rows[1:]:
            side = "tail" if whole["cut"] else "head"
            met = whole[side] + row["head"]
            if not row["cut"] or not whole["cut"]:
                whole[side] = met
            elif met:
                text, closed, sizes = close_groups(met)
                groups.append(text)
                pairs.append(closed)
                times.append(np.ones(len(closed), np.int64))
                whole |= {name: whole[name] + size for name, size in sizes.items()}
            if row["cut"]:
                groups.append(row["groups"])
                whole |= {name: whole[name] + row[name] for name in ("n_a", "n_b", "n_groups")}
                whole |= {"tail": row["tail"], "cut": True}
        whole["groups"] = ";".join(filter(None, groups))
    found, places = np.unique(np.concatenate(pairs), return_inverse=True)
    whole["links"] = found, np.bincount(places, np.concatenate(times), len(found)).astype(np.int64)
    return pa.Table.from_batches([_batch([whole])])


def cut_ranges(text: str, size: int) -> list[tuple[int, int, int, str]]:
    """Cuts a long text, with a space before it, into ranges of about ``size`` bytes.

    Each comes as where its piece of text starts, first and last byte, and the piece
    without its first space.  The piece goes on to the nearest places where both
    tokenizers end a token.  A range ends at such a place itself if it is far off,
    so that text without spaces is not tokenized over and over.
    """
    data = b" " + text.encode()
    ranges, low, base = [], 0, 0
    while low < len(data):
        high = min(low + size, len(data))
        after = SAFE_CUT.search(data, high) if high < len(data) else None
        end = after.start() if after else len(data)
        start = max((m.start() for m in SAFE_CUT.finditer(data, max(low, high - size // 8), high)), default=None)
        if start is None or end - high > size // 8:
            high = start = end
        ranges.append((base, low, high, data[base + 1:end].decode()))
        low, base = high, start
    return ranges


def token_groups(docs: DataFrame, tokenizers: tuple[str, bytes], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links`` of every row.

    ``tokenizers`` come from :func:`read_tokenizers`.  A space goes before each text.
    ``groups`` lists the ids of both sides group by group, as ``a1,a2|b1;a3|b2,b3``;
    ``links`` has how often each pair of ids overlaps.  Texts that are null or empty,
    or that one of the tokenizers cannot spell exactly, have no tokens: zeros, an
    empty text and no links.  Repeated rows are aligned alike, a null ``doc_id`` stays
    null, an empty table gives an empty result, and other columns are ignored.

    Texts of more than ``range_bytes`` are tokenized in ranges by different tasks; only
    the list of groups of one text is ever gathered in one place.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = spark.sparkContext.broadcast(tokenizers)  # two vocabularies
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))

    def align_whole(batches):
        for batch in text_slices(batches, limit=SLICE_BYTES):
            texts = batch.column("text").to_pylist()
            places = [i for i, text in enumerate(texts) if text]
            found = _aligner(*files.value).fragments(
                [texts[i] for i in places], [None] * len(places))
            fragments = [{"exact": False, "links": NO_LINKS} for _ in texts]
            for i, fragment in zip(places, found):
                fragments[i] = fragment
            yield _batch([{**f, "doc_id": d} for f, d in zip(fragments, batch.column("doc_id").to_pylist())])

    def cut(batches):
        key = task_base()
        for batch in text_slices(batches, limit=SLICE_BYTES):
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                parts = [(key, doc_id, n, *found) for n, found in enumerate(cut_ranges(text, range_bytes))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.string() if n == 6 else pa.int64()) for n, c in enumerate(zip(*parts))],
                    ["text_key", "doc_id", "part", "base", "low", "high", "text"])
                key += 1

    def align_ranges(batches):
        for batch in text_slices(batches, limit=SLICE_BYTES):
            columns = batch.to_pydict()
            found = _aligner(*files.value).fragments(
                columns["text"], list(zip(columns["base"], columns["low"], columns["high"])))
            yield _batch([{**f, "text_key": k, "doc_id": d, "part": p} for f, k, d, p in
                          zip(found, columns["text_key"], columns["doc_id"], columns["part"])])

    ranges = rows.where(is_long).mapInArrow(
        cut, "text_key long, doc_id long, part long, base long, low long, high long, text string")
    joined = stored(ranges.repartition("text_key", "part").mapInArrow(align_ranges, FRAGMENT_COLUMNS), "fragments")
    while (joined.agg(F.max("part")).first()[0] or 0) > 0:
        joined = stored(joined.groupBy("text_key", F.floor(F.col("part") / FAN_IN)).applyInArrow(
            lambda table: join_fragments(table), FRAGMENT_COLUMNS), "fragments")
    found = rows.where(~is_long).mapInArrow(align_whole, FRAGMENT_COLUMNS).union(joined)
    counts = [F.when(F.col("exact"), F.col(name)).otherwise(0).alias(name) for name in ("n_a", "n_b", "n_groups")]
    return found.select("doc_id", *counts, F.when(F.col("exact"), F.col("groups")).otherwise("").alias("groups"),
                        F.when(F.col("exact"), F.col("links")).otherwise(F.array()).alias("links"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replaces ``links`` by ``n_links``, ``n_best`` and ``count_sum``.

    A pair's count is how many links of the whole table hold it.  ``n_best``: links
    whose count is the highest of all pairs with the same second id, ties included;
    ``count_sum``: the counts of all links added up.

    Pairs with more than a 2**-19th of all links are fewer than 2**19, so they are
    broadcast, whatever the size of the table; the others are joined by a shuffle,
    which no pair can make uneven.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("_row", F.inline("links"))
    counts = stored(links.groupBy("a", "b").agg(F.sum("times").alias("count")), "link-counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    counts = stored(counts, "link-counts")
    limit = (counts.agg(F.sum("count")).first()[0] or 0) / FREQUENT
    frequent = F.broadcast(counts.where(F.col("count") > limit))
    rest = links.join(frequent, ["a", "b"], "left_anti").join(counts.where(F.col("count") <= limit), ["a", "b"])
    found = links.join(frequent, ["a", "b"]).unionByName(rest)
    sums = found.groupBy("_row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    zero = {"n_links": 0, "n_best": 0, "count_sum": 0}
    return rows.drop("links").join(sums, "_row", "left").fillna(zero).drop("_row")
