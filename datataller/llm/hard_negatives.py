"""Hard negatives: rows of another label that score nearly as high as a positive.

A score is an inner product.  The anchors form a spanning tree of short edges.  If a
row's score at an anchor is known, its score at a neighbouring anchor differs by at
most the edge's length times the row's norm.  So going through the tree, only rows
whose bounds reach into an anchor's window of wanted scores are scored there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from datataller.session import fresh_path, ship_package

from .common import stored

ANCHORS_PER_PASS = 8192
ANCHORS_PER_TREE = 1024
FOUND = "place long, score double, vec_id long"


def matrix_of(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    sizes, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width))
    matrix[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return matrix


def spanning_tree(points: np.ndarray) -> list[list[tuple[int, float]]]:
    """Children of each point, with distances, in a minimal spanning tree from point 0."""
    children: list[list[tuple[int, float]]] = [[] for _ in points]
    nearest = np.full(len(points), np.inf)
    parent, outside, at = np.zeros(len(points), int), np.ones(len(points), bool), 0
    for _ in range(len(points) - 1):
        outside[at] = False
        distance = np.sqrt(((points - points[at]) ** 2).sum(1))
        closer = outside & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], at
        at = int(np.argmin(np.where(outside, nearest, np.inf)))
        children[parent[at]].append((at, float(nearest[at])))
    return children


class Best:
    """The first ``count`` rows of each place: higher scores first, then smaller ids."""

    def __init__(self, places: int, count: int):
        self.count, self.least = count, np.full(places, -np.inf)
        self.place, self.score, self.vec_id = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)

    def add(self, place: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        place, score, vec_id = (np.concatenate(pair) for pair in (
            (self.place, place), (self.score, score), (self.vec_id, vec_id)))
        order = np.lexsort((vec_id, -score, place))
        place, score, vec_id = place[order], score[order], vec_id[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        keep = rank < self.count
        self.place, self.score, self.vec_id = place[keep], score[keep], vec_id[keep]
        full = rank == self.count - 1
        self.least[place[full]] = score[full]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.place), pa.array(self.score), pa.array(self.vec_id)],
                                          ["place", "score", "vec_id"])


class Anchors:
    """The anchors of one pass, sorted by label so that trees join similar ones."""

    def __init__(self, rows: pa.Table, width: int):
        rows = rows.sort_by([("label", "ascending"), ("vec_id", "ascending")]).combine_chunks()
        self.width, self.vec_id, self.label = width, rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.matrix = matrix_of(rows["vector"].combine_chunks(), width)
        self.trees = [(start, spanning_tree(self.matrix[start:start + ANCHORS_PER_TREE]))
                      for start in range(0, len(self.vec_id), ANCHORS_PER_TREE)]

    def nearest_of_label(self, vec_id: np.ndarray, label: np.ndarray, rows: np.ndarray, best: Best) -> None:
        """Adds the rows to the first ones of each anchor with the same label."""
        for value in np.unique(label):
            places, own = np.flatnonzero(self.label == value), np.flatnonzero(label == value)
            if not len(places):
                continue
            scores = self.matrix[places] @ rows[own].T
            scores[self.vec_id[places][:, None] == vec_id[own]] = -np.inf
            if len(own) > best.count:
                least = np.partition(scores, -best.count, axis=1)[:, -best.count]
                best.least[places] = np.maximum(best.least[places], least)
            at, row = np.nonzero((scores >= best.least[places][:, None]) & (scores > -np.inf))
            best.add(places[at], scores[at, row], vec_id[own[row]])

    def scored_in_windows(self, windows: np.ndarray, label: np.ndarray, rows: np.ndarray
                          ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each anchor with the rows of other labels that may lie in its window (lowest
        and highest score), and their scores."""
        norms = np.sqrt((rows ** 2).sum(1))
        for start, children in self.trees:
            waiting = [(0, None, None, 0.0)]
            while waiting:
                node, low, high, edge = waiting.pop()
                anchor = start + node
                if low is None:
                    wanted = np.arange(len(rows))
                    low, high = np.empty(len(rows)), np.empty(len(rows))
                else:
                    low, high = low - edge * norms, high + edge * norms
                    # Scores are whole numbers; half a unit makes up for rounded bounds.
                    wanted = np.flatnonzero((high >= windows[anchor, 0] - 0.5) & (low <= windows[anchor, 1] + 0.5))
                part = rows if 4 * len(wanted) > len(rows) else rows[wanted]
                scores = part @ self.matrix[anchor]
                scores = scores[wanted] if len(part) > len(wanted) else scores
                low[wanted] = high[wanted] = scores
                waiting += [(child, low, high, length) for child, length in children[node]]
                other = label[wanted] != self.label[anchor]
                yield anchor, wanted[other], scores[other]


def _over_batches(vectors: DataFrame, width: int, best: Callable[[], Best], add: Callable) -> DataFrame:
    """The first rows of every place in each partition of ``vectors``."""
    def compute(batches):
        found = best()
        for batch in batches:
            add(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(),
                matrix_of(batch.column("vector"), width), found)
        yield found.batch()

    return vectors.mapInArrow(compute, FOUND)


def _first(rows: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("place").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` of whole numbers.  An anchor's
    positives are the first other rows of its label; for each, the first rows of other
    labels whose score lies between the two shares of the positive's are its negatives.
    Higher scores come first, ties by smaller ``vec_id``.

    Rows with a null in any of these columns, or a component that is null or not finite,
    take no part.  Of rows that repeat a ``vec_id`` the smallest in label and vector
    counts.  Shorter vectors are filled up with zeros, anchors without positives or
    negatives give no rows, and other columns are ignored.

    All rows are held against every anchor, block by block: a pass over the stored
    vectors takes about 8192 anchors, which is what is broadcast and held by the driver.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.col("vector").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    rows = stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
                  .select("vec_id", "row.label", "row.vector"), "vectors")
    chosen = rows.where(is_anchor)
    count, width = chosen.count(), rows.agg(F.max(F.size("vector"))).first()[0] or 0
    folder = fresh_path(spark, "hard-negatives")
    columns = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    spark.createDataFrame([], columns).write.parquet(folder)
    passes = -(-count // ANCHORS_PER_PASS)
    for number in range(passes):
        block = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toArrow()
        if not block.num_rows:
            continue
        anchors = Anchors(block, width)
        _mine(spark, rows, anchors, positives, negatives, low_percent, high_percent).write.mode("append").parquet(folder)
    return spark.read.schema(columns).parquet(folder)


def _mine(spark, rows: DataFrame, anchors: Anchors, positives: int, negatives: int, low_percent: int,
          high_percent: int) -> DataFrame:
    """Hard negatives of the anchors of one pass."""
    sent = spark.sparkContext.broadcast(anchors)
    near = _over_batches(rows, anchors.width, lambda: Best(len(sent.value.vec_id), positives),
                         lambda vec_id, label, matrix, best: sent.value.nearest_of_label(vec_id, label, matrix, best))
    near = _first(near, positives).toArrow().sort_by([("place", "ascending"), ("rank", "ascending")])
    anchor, score = near["place"].to_numpy(), near["score"].to_numpy()
    bounds = spark.sparkContext.broadcast(
        (anchor, low_percent * score / 100, high_percent * score / 100))  # of each positive

    def add(vec_id, label, matrix, best):
        anchor, low, high = bounds.value
        reach = np.full((len(sent.value.vec_id), 2), (np.inf, -np.inf))
        usable = np.maximum(low, best.least) <= high
        np.minimum.at(reach[:, 0], anchor[usable], np.maximum(low, best.least)[usable])
        np.maximum.at(reach[:, 1], anchor[usable], high[usable])
        first = np.searchsorted(anchor, np.arange(len(reach) + 1))
        found = []
        for at, row, scores in sent.value.scored_in_windows(reach, label, matrix):
            for place in range(first[at], first[at + 1]):
                inside = np.flatnonzero((scores >= max(low[place], best.least[place])) & (scores <= high[place]))
                if len(inside) > best.count:
                    least = np.partition(scores[inside], -best.count)[-best.count]
                    inside = inside[scores[inside] >= least]
                if len(inside):
                    found.append((np.full(len(inside), place), scores[inside], vec_id[row[inside]]))
        if found:
            best.add(*(np.concatenate(column) for column in zip(*found)))

    found = _first(_over_batches(rows, anchors.width, lambda: Best(len(bounds.value[0]), negatives), add), negatives)
    pairs = pa.table({"place": pa.array(np.arange(len(anchor))), "anchor_id": pa.array(anchors.vec_id[anchor]),
                      "positive_id": near["vec_id"], "positive_score": near["score"]})
    pairs = spark.createDataFrame(pairs)  # at most ``positives`` rows an anchor
    return found.join(F.broadcast(pairs), "place").select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"),
        F.col("positive_score").cast("long"), F.col("score").cast("long").alias("negative_score"))
