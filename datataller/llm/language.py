"""Language identification with spans for mixed-language text.

Every word gets a score for each language from its letter trigrams.  Scripts
narrow the candidates: a language competes only for words in a script that it was
seen to use.  Viterbi decoding with a penalty for each switch then labels the
words, so a few foreign words do not end a span but a foreign passage does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datataller.session import ship_package

from .common import text_slices

BUCKETS = 1 << 16
SWITCH_PENALTY = 8.0
UNKNOWN = "und"
# Texts per language that the scores are learned from, at most.
SAMPLE_ROWS = 1000
# Words decoded side by side; bounds the memory of one slice.
SLICE_BYTES = 4 << 20

# First code points of the ranges that a script's letters lie in; the range ends
# where the next one starts.
SCRIPT_STARTS = [(0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
                 (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"),
                 (0x0F00, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
                 (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
                 (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
                 (0x20000, "han")]
_STARTS = np.array([start for start, _ in SCRIPT_STARTS])
_NAMES = sorted({name for _, name in SCRIPT_STARTS})
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPT_STARTS], dtype=np.uint8)

# Whether each code point of the planes that hold letters is one, and its script.
_POINTS = 0x40000
_LETTER = np.array([chr(c).isalpha() for c in range(_POINTS)])
_SCRIPT_OF = _SCRIPT[np.searchsorted(_STARTS, np.arange(_POINTS), side="right") - 1]


@dataclass
class Words:
    """The words (runs of letters) of some texts, one text after another."""
    trigrams: np.ndarray  # bucket of the trigram that starts at each letter, word edges included
    firsts: np.ndarray  # where each word's trigrams start
    scripts: np.ndarray  # of each word's first letter
    offsets: np.ndarray  # where each text's words start
    places: np.ndarray  # character at which each word starts in its text
    ends: np.ndarray


def split_words(texts: list[str | None]) -> Words:
    # A few characters become two in lower case, which would shift places.
    lowered = [low if len(low := text.lower()) == len(text) else text for text in (t or "" for t in texts)]
    joined = np.frombuffer("\n".join(["", *lowered, "", ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    plain = np.minimum(joined, _POINTS - 1)
    letter = _LETTER[plain]
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    ends = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    symbols = np.where(letter, joined, 0).astype(np.uint32)
    # A trigram is centred on each letter; outside the word it sees an edge.
    mixed = (symbols[:-2] * np.uint32(0x9E3779B1) ^ symbols[1:-1] * np.uint32(0x85EBCA6B)) + symbols[2:] * np.uint32(0xC2B2AE35)
    buckets = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    inside = letter[1:-1]
    firsts = np.concatenate(([0], np.cumsum(ends - starts)[:-1])) if len(starts) else np.empty(0, np.int64)
    text_starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in lowered]))) + 1
    offsets = np.searchsorted(starts, text_starts)
    base = np.repeat(text_starts[:-1], np.diff(offsets))
    return Words(buckets[inside], firsts, _SCRIPT_OF[plain[starts]], offsets, starts - base, ends - base)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # log probability of each trigram bucket, by language
    scripts: np.ndarray  # whether each language uses each script

    @classmethod
    def of(cls, rows: Iterator[tuple[str, list[str]]]) -> "LanguageModel":
        """Learns from ``(language, texts)`` pairs."""
        rows = sorted(rows)
        counts = np.zeros((BUCKETS, len(rows)))
        scripts = np.zeros((len(rows), len(_NAMES)))
        for number, (_, texts) in enumerate(rows):
            words = split_words(texts)
            counts[:, number] = np.bincount(words.trigrams, minlength=BUCKETS)
            scripts[number] = np.bincount(words.scripts, minlength=len(_NAMES))
        totals = counts.sum(axis=0)
        scores = np.log(counts + 0.1) - np.log(totals + 0.1 * BUCKETS)
        used = scripts > 0.001 * scripts.sum(axis=1, keepdims=True)
        return cls([name for name, _ in rows], scores.astype(np.float32), used)

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of each word in each language.  A language that does not use
        the word's script is out, unless none does."""
        if not len(words.firsts) or not self.languages:
            return np.zeros((len(words.firsts), max(1, len(self.languages))), np.float32)
        scores = np.stack([np.add.reduceat(column[words.trigrams], words.firsts)
                           for column in np.ascontiguousarray(self.scores.T)], axis=1)
        allowed = self.scripts.T[words.scripts]
        return np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, scores.min(axis=1, keepdims=True) - 100)


def decode(scores: np.ndarray, offsets: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Best language of each word: the labels of a text that maximise the sum of
    its scores less ``penalty`` for each switch.  Texts advance side by side."""
    labels = np.zeros(len(scores), dtype=np.int32)
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    if not len(order):
        return labels
    starts, lengths = offsets[:-1][order], lengths[order]
    # active[t]: texts with more than t words; they come first.
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left").tolist()
    state = scores[starts].copy()
    stay = np.ones(scores.shape, dtype=bool)
    best = np.zeros(len(scores), dtype=np.int32)
    for step in range(1, lengths[0]):
        count = active[step]
        at, now = starts[:count] + step, state[:count]
        top = now.argmax(axis=1)
        switched = now[np.arange(count), top][:, None] - penalty
        best[at] = top
        stay[at] = now >= switched
        state[:count] = np.maximum(now, switched) + scores[at]
    now = state.argmax(axis=1).astype(np.int32)
    for step in range(int(lengths[0]) - 1, -1, -1):
        count = active[step]
        at = starts[:count] + step
        labels[at] = now[:count]
        if step:
            now[:count] = np.where(stay[at, now[:count]], now[:count], best[at])
    return labels


def learn_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Model from the ``text`` and ``lang`` of about ``sample_rows`` texts of each
    language, chosen by a hash of ``doc_id``.  Rows without either are left out."""
    rows = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"),
                       F.xxhash64("doc_id").alias("hash")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    wanted = F.lit(False)
    for lang, count in sizes.items():
        share = min(1.0, sample_rows / count)
        wanted |= (F.col("lang") == lang) & (F.pmod("hash", F.lit(1 << 30)) < int(share * (1 << 30)))
    texts: dict[str, list[str]] = {lang: [] for lang in sizes}
    for lang, text in rows.where(wanted).select("lang", "text").toLocalIterator():
        texts[lang].append(text)
    return LanguageModel.of((lang, found) for lang, found in texts.items() if found)


def identify_languages(docs: DataFrame, model: LanguageModel, with_spans: bool = True) -> DataFrame:
    """``docs`` rows' ``doc_id`` with ``lang_pred``, ``score`` and ``spans``.

    ``spans`` lists ``(start, end, lang)``, the characters of each run of words in
    one language; ``lang_pred`` is the language with most letters and ``score``
    their share.  Null texts and texts without letters are ``und`` with score 0
    and no spans, as are all where no language was learned.  Only ``text`` decides; rows stay where they are.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)  # 65,536 scores a language
    schema = "doc_id long, lang_pred string, score double"
    if with_spans:
        schema += ", spans array<struct<start: int, end: int, lang: string>>"

    def compute(batches):
        model = sent.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in text_slices(batches, limit=SLICE_BYTES):
            words = split_words(batch.column("text").to_pylist())
            labels = decode(model.word_scores(words), words.offsets)
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))
            letters = np.zeros((batch.num_rows, len(names)))
            np.add.at(letters, (text, labels), words.ends - words.places)
            total = letters.sum(axis=1)
            top = np.where(total > 0, letters.argmax(axis=1), len(names) - 1)
            score = np.where(names[top] == UNKNOWN, 0.0, letters[np.arange(batch.num_rows), top] / np.maximum(total, 1))
            columns = [batch.column("doc_id"), pa.array(names[top], pa.string()), pa.array(score)]
            if with_spans:
                new = np.flatnonzero(np.diff(text, prepend=-1).astype(bool) | np.diff(labels, prepend=-1).astype(bool))
                last = np.append(new[1:], len(labels)) - 1 if len(new) else new
                spans = pa.StructArray.from_arrays(
                    [pa.array(words.places[new].astype(np.int32)), pa.array(words.ends[last].astype(np.int32)),
                     pa.array(names[labels[new]], pa.string())], ["start", "end", "lang"])
                edges = np.searchsorted(text[new], np.arange(batch.num_rows + 1))
                columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), spans))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "spans"][:len(columns)])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(compute, schema)
