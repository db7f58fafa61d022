"""Quality scores by nearest-neighbour voting on latent-semantic vectors.

Texts become weighted counts of their words, beside counts of how they are written,
and a truncated singular value decomposition of labelled texts gives the latent
dimensions.  The labelled
vectors are few and broadcast; every document takes its cosine with all of them,
block by block, and the nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datataller.session import ship_package

from .common import text_slices, word_digests

# Columns for words and for patterns of writing.
WORD_BUCKETS, BUCKETS = 1 << 13, 1 << 12
DIMENSIONS = 48
# Length of a text's word part; its patterns of writing have one of about 10.
WORD_SHARE = 8.0
NEIGHBOURS = 25
# Labelled texts that are kept as neighbours, at most.
SAMPLE_ROWS = 4000
BLOCK_ROWS = 512

# Each byte's class: letters of a case are alike, so that patterns describe how a
# text is written; other ASCII characters stand for themselves.
_CLASS = np.arange(256, dtype=np.uint32)
_CLASS[ord("a"):ord("z") + 1] = ord("a")
_CLASS[ord("A"):ord("Z") + 1] = ord("A")
_CLASS[ord("0"):ord("9") + 1] = ord("0")
_CLASS[128:] = ord("a")


def word_features(texts: list[str | None]) -> np.ndarray:
    """One row per text: hashed word counts on a logarithmic scale."""
    digests, offsets = word_digests(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    places = rows * WORD_BUCKETS + (digests >> np.uint64(51)).astype(np.int64)
    return np.log1p(np.bincount(places, minlength=len(texts) * WORD_BUCKETS)).reshape(-1, WORD_BUCKETS).astype(np.float32)


def text_features(texts: list[str | None]) -> np.ndarray:
    """One row per text: logarithms of the shares of hashed patterns.

    Half the columns count runs of four byte classes; the others count words that
    repeat the word before or any earlier one, and words by length.  Shares make
    texts of different lengths comparable.
    """
    rows = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    half = BUCKETS // 2
    for row, text in zip(rows, texts):
        raw = np.frombuffer(b"  " + (text or "").encode("utf-8", "surrogatepass") + b"  ", dtype=np.uint8)
        kinds = _CLASS[raw]
        shapes = ((kinds[:-3] * 31 + kinds[1:-2]) * 31 + kinds[2:-1]) * 31 + kinds[3:]
        row[:half] = np.bincount((shapes * np.uint32(0x9E3779B1)) >> np.uint32(21), minlength=half)
        inside = raw > 32
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        if len(starts) > 1:
            ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
            sums = np.concatenate(([0], np.cumsum(raw.astype(np.int64) ** 3)))
            word = sums[ends] - sums[starts]  # tells most words apart
            row[half] = (word[1:] == word[:-1]).sum()
            row[half + 1] = len(word) - len(np.unique(word))
            lengths = np.minimum(ends - starts, 40)
            row[half + 2:half + 43] = np.bincount(lengths, minlength=41)
        row[:half] /= max(1, len(shapes))
        row[half:] /= max(1, len(starts))
    return np.log1p(200 * rows)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourModel:
    word_weights: np.ndarray  # rare words count more
    mean: np.ndarray
    axes: np.ndarray  # features to latent dimensions
    vectors: np.ndarray  # unit vectors of the labelled texts
    labels: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], labels: list[int]) -> "NeighbourModel":
        blocks = [slice(at, at + BLOCK_ROWS) for at in range(0, len(texts), BLOCK_ROWS)]
        holding = sum((np.count_nonzero(word_features(texts[b]), axis=0) for b in blocks), np.zeros(WORD_BUCKETS))
        weights = np.log((1 + len(texts)) / (1 + holding)).astype(np.float32)
        features = np.empty((len(texts), WORD_BUCKETS + BUCKETS), np.float32)
        for block in blocks:
            features[block] = cls.features(texts[block], weights)
        mean = features.mean(axis=0) if len(texts) else np.zeros(features.shape[1], np.float32)
        # Truncated singular value decomposition by subspace iteration.
        features -= mean
        axes = np.random.default_rng(1).standard_normal((len(mean), DIMENSIONS)).astype(np.float32)
        for _ in range(4):
            axes, _ = np.linalg.qr(features.T @ (features @ axes) if len(texts) else axes)
        return cls(weights, mean, axes, unit(features @ axes), np.asarray(labels, np.float32))

    @staticmethod
    def features(texts: list[str | None], word_weights: np.ndarray) -> np.ndarray:
        """Weighted words, scaled to a common length, and patterns of writing."""
        words = word_features(texts) * word_weights
        return np.concatenate((WORD_SHARE * unit(words), text_features(texts)), axis=1)

    def project(self, features: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space."""
        return unit((features - self.mean) @ self.axes)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        found = []
        for at in range(0, len(texts), BLOCK_ROWS):
            near = self.project(self.features(texts[at:at + BLOCK_ROWS], self.word_weights)) @ self.vectors.T
            count = min(NEIGHBOURS, len(self.labels))
            top = np.argpartition(-near, count - 1, axis=1)[:, :count]
            # The fourth power lets the nearest ones outvote the merely similar.
            weight = np.maximum(np.take_along_axis(near, top, axis=1), 1e-3) ** 4
            found.append((weight * self.labels[top]).sum(axis=1) / weight.sum(axis=1))
        return np.concatenate(found) if found else np.empty(0)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> NeighbourModel:
    """Model from at most about ``sample_rows`` labelled texts, half of them of
    each label where there are enough, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; nulls are left out).  Texts
    are whole.  Without any labelled row every text will score 0.5.
    """
    rated = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality is not null")
    sizes = {r["quality"]: r["count"] for r in rated.groupBy("quality").count().collect()}
    chosen = F.lit(False)
    for label, count in sizes.items():
        share = min(1.0, sample_rows / len(sizes) / count)
        chosen |= (F.col("quality") == label) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(rated.where(chosen)), "doc_id")  # about sample_rows rows
    rows = sorted((r["quality"], r["text"] or "") for r in sample.select("quality", "text").toLocalIterator())
    return NeighbourModel.of([text for _, text in rows], [label for label, _ in rows])


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every row of ``docs``.

    Only ``text`` decides; null counts as empty, and empty texts are scored too.
    Repeated rows score alike, and rows stay where they are.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample

    def compute(batches):
        for batch in text_slices(batches):
            scores = sent.value.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(compute, "doc_id long, score double")
