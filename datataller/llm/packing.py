"""Order-preserving packing of token streams into fixed-length sequences.

The documents' tokens form one stream per input partition, in input order.
Dynamic programming chooses where to cut it into windows: at the end of a
document for free, at the end of a sentence or, in text without sentences,
between words at a penalty.  It minimises padding plus penalties; a monotone
queue finds each position's best predecessor in constant time on average.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import deque
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from datataller.session import ship_package

from .common import task_base, text_slices

SENTENCE_PENALTY = 8
WORD_PENALTY = 48
# Longer runs of white space, or of other characters without any, overflow the stack of the
# fast tokenizer or take it very long; texts with one go to the slower one.
LONG_RUN = re.compile(r"\s{50000}|\S{50000}")
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 0
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def special_tokens(tokenizer_json: str) -> dict[str, int]:
    """Strings that the vocabulary file maps to ids of their own, wherever they occur."""
    return {token["content"]: token["id"]
            for token in json.loads(Path(tokenizer_json).read_text(encoding="utf-8"))["added_tokens"]}


def read_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Byte strings and ids of a byte-level BPE vocabulary file in JSON form."""
    return ranks_of(Path(tokenizer_json).read_text(encoding="utf-8"))


def ranks_of(rules: str) -> dict[bytes, int]:
    """As :func:`read_ranks`, of the file's content.

    The file writes each byte as a printable character: itself where it is
    printable, else the next free one from U+0100 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
    model = json.loads(rules)
    special = {token["content"] for token in model["added_tokens"]}
    return {bytes(byte_of[c] for c in token): number
            for token, number in model["model"]["vocab"].items() if token not in special}


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Positions at which to cut a stream that ends at ``places[-1]``.

    ``places`` are the allowed cuts, rising, no two of them (nor 0 and the
    first) more than ``length`` apart; each costs its penalty, and a window
    costs its padding.  Returns the chosen places, the last one included.
    """
    queue = deque([(0.0, 0, -1)])  # (cost so far + place, place, index), costs rising
    previous = []
    for index, (place, penalty) in enumerate(zip(places.tolist(), penalties.tolist())):
        while place - queue[0][1] > length:
            queue.popleft()
        best, _, before = queue[0]
        previous.append(before)
        value = best + length + penalty
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, index))
    cuts, index = [], len(previous) - 1
    while index >= 0:
        cuts.append(int(places[index]))
        index = previous[index]
    return cuts[::-1]


class Packer:
    """Packs one partition's documents in order, holding a bounded part of them."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int], rules: str, length: int, base: int, with_ids: bool):
        self.encoding = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.rules = rules
        self.length, self.sequence, self.with_ids = length, base, with_ids
        size = max([*ranks.values(), *special.values()]) + 1
        self.ends, self.opens = np.zeros(size, bool), np.zeros(size, bool)
        for token, number in ranks.items():
            self.ends[number] = token.endswith((b".", b"!", b"?", b"\n"))
            self.opens[number] = token[:1].isspace()
        self.waiting: list[tuple[int | None, np.ndarray, int, int]] = []  # doc_id, ids, start, tokens of the document

    def encode(self, text: str) -> list[int]:
        if len(text) >= 50_000 and LONG_RUN.search(text):
            return Tokenizer.from_str(self.rules).encode(text, add_special_tokens=False).ids
        return self.encoding.encode(text, allowed_special="all")

    def cut_places(self) -> tuple[np.ndarray, np.ndarray]:
        """Allowed cuts in the waiting stream and their penalties."""
        ids = np.concatenate([ids for _, ids, _, _ in self.waiting])
        cost = np.full(len(ids) + 1, np.inf)
        opens = np.append(self.opens[ids[1:]], True)
        words = np.flatnonzero(opens) + 1
        cost[words] = WORD_PENALTY
        cost[np.flatnonzero(self.ends[ids] & (opens | self.ends[ids])) + 1] = SENTENCE_PENALTY
        cost[np.cumsum([len(ids) for _, ids, _, _ in self.waiting])] = 0
        # Between sentence ends less than 64 tokens apart, no word cuts are needed.
        strong = np.flatnonzero(cost <= SENTENCE_PENALTY)
        gap = np.diff(np.concatenate(([0], strong)))
        cost[(cost == WORD_PENALTY) & np.append(np.repeat(gap < 64, gap), True)[:len(cost)]] = np.inf
        cost[0] = np.inf
        places = np.flatnonzero(np.isfinite(cost))
        # A run without any boundary is cut every quarter of a window.
        gaps = np.diff(np.concatenate(([0], places)))
        step = max(1, self.length // 4)
        forced = [np.arange(end - gap + step, end, step) for end, gap in
                  zip(places[gaps > step].tolist(), gaps[gaps > step].tolist())]
        if forced:
            extra = np.concatenate(forced)
            cost[extra] = 2 * WORD_PENALTY
            places = np.flatnonzero(np.isfinite(cost))
        return places, cost[places]

    def flush(self, last: bool) -> list[tuple]:
        """Pieces of the sequences that are settled; the last window stays open."""
        if not self.waiting:
            return []
        cuts = choose_cuts(*self.cut_places(), self.length)
        if not last:
            cuts.pop()
        pieces, left, begin = [], deque(self.waiting), 0
        for cut in cuts:
            offset = 0
            while begin < cut:
                doc_id, ids, start, tokens = left.popleft()
                part = ids[:cut - begin]
                pieces.append((doc_id, start, len(part), zlib.crc32(part.tobytes()), tokens, self.sequence, offset)
                              + ((part,) if self.with_ids else ()))
                if len(part) < len(ids):
                    left.appendleft((doc_id, ids[len(part):], start + len(part), tokens))
                offset, begin = offset + len(part), begin + len(part)
            self.sequence += 1
        self.waiting = list(left)
        return pieces

    def add(self, doc_ids: list, texts: list[str | None]) -> list[tuple]:
        for doc_id, text in zip(doc_ids, texts):
            ids = np.array(self.encode(text or "") + [END_OF_DOCUMENT], dtype="<u4")
            self.waiting.append((doc_id, ids, 0, len(ids)))
        return self.flush(last=False)


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = 1024, with_ids: bool = True) -> DataFrame:
    """Pack whole documents into sequences of at most ``length`` tokens.

    A document is its text's byte-level BPE ids followed by id 0; null text
    counts as empty, so every row, repeated ones included, gives at least one
    piece.  A piece has ``doc_id`` (may be null), ``start`` (the document's ids
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and,
    on request, its ``ids``.  A special token spelled out in a text gets its own
    id.  Nothing is shuffled: sequences hold documents of one input
    partition, whose last sequence may be short.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        (read_ranks(tokenizer_json), special_tokens(tokenizer_json), Path(tokenizer_json).read_text(encoding="utf-8")))
    schema = PIECES + (", ids array<int>" if with_ids else "")
    names = [field.split()[0] for field in schema.split(", ")]

    def compute(batches):
        packer = Packer(*vocabulary.value, length, task_base(), with_ids)

        def batch_of(pieces):
            columns = list(zip(*pieces))
            arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
            if with_ids:
                ends = np.cumsum([0] + [len(part) for part in columns[7]])
                arrays.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                       pa.array(np.concatenate(columns[7]).astype(np.int32))))
            return pa.RecordBatch.from_arrays(arrays, names)

        for batch in text_slices(batches):
            if pieces := packer.add(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                yield batch_of(pieces)
        if pieces := packer.flush(last=True):
            yield batch_of(pieces)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(compute, schema)
