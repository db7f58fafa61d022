"""Logistic regression with every word as a feature.

There may be millions of words, so weights, gradient and steps are tables.  The driver
sees only sums and the most frequent words.  These hang together (phrases), and a
plain gradient method needs hundreds of steps for that, so each step solves for them jointly
and for every other word by its own curvature; then the best mix of this step and the last one is
taken, as in conjugate gradients.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datataller.operators.joins import join_with_frequent_apart
from datataller.session import Scratch, ship_package

MAX_STEPS = 500
# Words that are solved for jointly; only the number of steps depends on it.
JOINT = 1024
# Steps after which the joint curvature is computed anew.
RENEW = 10
# Length of the gradient at the optimum.  No weight is further from its optimum than that.
TOLERANCE = 1e-7
_ROWS_AT_ONCE = 2048


def _numbered(rows: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Words (``id``, ``word``), rows with the ids of their words, the rows of each word that is
    not solved for jointly, and the number of ids that are: 0, the intercept, and frequent words."""
    pairs = scratch.store(rows.select("row", F.explode("words").alias("word")), "row-words")
    counts = scratch.store(pairs.groupBy("word").agg(F.count("*").alias("times")), "word-counts")
    top = [r.word for r in counts.orderBy(F.desc("times"), "word").limit(JOINT).collect()]
    joint = rows.sparkSession.createDataFrame([(i, w) for i, w in enumerate(top, 1)], "joint long, word string")
    own = F.monotonically_increasing_id() + len(top) + 1
    words = scratch.store(counts.join(F.broadcast(joint), "word", "left").select(
        F.coalesce("joint", own).alias("id"), "word"), "word-ids")
    ids = scratch.store(join_with_frequent_apart(pairs, words, "word").select("row", "id"), "row-word-ids")
    single = F.col("id") > len(top)
    lists = ids.groupBy("row").agg(F.collect_list(F.when(~single, F.col("id").cast("int"))).alias("joint"),
                                   F.collect_list(F.when(single, F.col("id"))).alias("single"))
    numbered = rows.select("row", "label").join(lists, "row", "left").select(
        "row", "label", F.concat(F.array(F.lit(0)), F.coalesce("joint", F.array().cast("array<int>"))).alias("joint"),
        F.coalesce("single", F.array().cast("array<bigint>")).alias("single"))
    numbered = scratch.store(numbered, "numbered-rows")
    users = scratch.store(ids.where(single).groupBy("id").agg(F.collect_list("row").alias("rows")), "word-rows")
    scratch.drop(pairs, counts, ids)
    return words, numbered, users, len(top) + 1


def _joint_curvature(rows: DataFrame, size: int) -> np.ndarray:
    """Second derivatives of the losses in ``rows`` by the weights of the first ``size`` ids."""
    ship_package(rows.sparkSession)

    def partial(batches):
        total = np.zeros((size, size))
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.iloc[start:start + _ROWS_AT_ONCE]
                used = np.zeros((len(part), size))
                used[np.repeat(np.arange(len(part)), part.joint.map(len)), np.concatenate(part.joint.to_numpy())] = 1
                total += (used.T * part.bend.to_numpy()) @ used
        yield pd.DataFrame({"id": np.arange(size), "line": list(total)})

    def add(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": lines.id[:1], "line": [np.sum(lines.line.to_list(), axis=0)]})

    schema = "id int, line array<double>"
    chance = _chance(F.col("score"))
    lines = rows.select("joint", (chance * (1 - chance)).alias("bend")).mapInPandas(partial, schema).groupBy(
        "id").applyInPandas(add, schema).collect()
    return np.array([r.line for r in sorted(lines, key=lambda r: r.id)])


def _chance(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def _loss(score: Column) -> Column:
    """Logistic loss, written so that no exponential overflows."""
    return F.greatest(score, F.lit(0.0)) + F.log1p(F.exp(-F.abs(score))) - F.col("label") * score


def _mix(rows: DataFrame, penalty: np.ndarray) -> np.ndarray:
    """How much of ``change`` and of ``last`` to add to the scores.  ``penalty`` has the products of
    weights, changes and last steps with each other."""
    chance = _chance(F.col("score"))
    bend, off = chance * (1 - chance), chance - F.col("label")
    change, last = F.col("change"), F.col("last")
    sums = rows.agg(*(F.sum(c) for c in (off * change, off * last, bend * change * change, bend * change * last,
                                         bend * last * last))).first()
    slope = np.array(sums[:2]) + penalty[0, 1:]
    curvature = np.array([[sums[2], sums[3]], [sums[3], sums[4]]]) + penalty[1:, 1:]
    scale = np.sqrt(np.where(np.diag(curvature) > 0, np.diag(curvature), 1))
    mix = -np.linalg.lstsq(curvature / np.outer(scale, scale), slope / scale, rcond=1e-12)[0] / scale
    # Far from the optimum a whole step may lead uphill.
    shares = [0.0, *(0.5 ** k for k in range(12))]
    losses = rows.agg(*(F.sum(_loss(F.col("score") + float(s * mix[0]) * change + float(s * mix[1]) * last))
                        for s in shares)).first()
    totals = [loss + np.array([1, *(s * mix)]) @ penalty @ np.array([1, *(s * mix)]) / 2 for s, loss in zip(shares, losses)]
    return mix * next((s for s, total in zip(shares[1:], totals[1:]) if total <= totals[0] * (1 + 1e-12)), shares[-1])


def fit_word_weights(rows: DataFrame) -> DataFrame:
    """``word`` and ``weight`` for every word in ``rows`` (``words``: distinct words, ``label``
    0 or 1), and the intercept as the weight of the null word.

    Minimises half the squared weights plus the logistic losses; the intercept has no
    penalty.  What the driver holds does not grow with the rows or words.
    """
    scratch = Scratch()
    rows = scratch.store(rows.select(F.monotonically_increasing_id().alias("row"), "words",
                                     F.col("label").cast("double").alias("label")), "rows-to-learn")
    count, positive = rows.agg(F.count("*"), F.sum("label")).first()
    if not 0 < (positive or 0) < count:
        raise ValueError("the rows to learn from hold a single class")
    words, numbered, users, size = _numbered(rows, scratch)
    scratch.drop(rows)
    start, zero = float(np.log(positive / (count - positive))), F.lit(0.0)
    scores = numbered.select("*", F.lit(start).alias("score"), zero.alias("last"))
    weights = words.select("id").union(words.sparkSession.range(1)).select(
        "id", F.when(F.col("id") == 0, start).otherwise(0.0).alias("weight"), zero.alias("last"))
    penalised = (F.col("id") > 0).cast("double")
    stored_scores = stored_weights = None
    for step in range(MAX_STEPS):
        chance = _chance(F.col("score"))
        sums = scores.select(F.explode(F.concat(F.col("joint").cast("array<bigint>"), "single")).alias("id"),
                             (chance - F.col("label")).alias("off"), (chance * (1 - chance)).alias("bend")).groupBy(
            "id").agg(F.sum("off").alias("off"), F.sum("bend").alias("bend"))
        slope = F.col("off") + penalised * F.col("weight")
        following = scratch.store(weights.join(sums, "id").select(
            "id", "weight", "last", slope.alias("slope"), (-slope / (penalised + F.col("bend"))).alias("change")), "word-weights")
        if stored_weights is not None:
            scratch.drop(stored_weights)
        stored_weights = following
        if following.agg(F.sum(F.col("slope") ** 2)).first()[0] <= TOLERANCE ** 2:
            break

        if step % RENEW == 0:
            curvature = _joint_curvature(scores, size) + np.diag([0.0] + [1.0] * (size - 1))
        slopes = np.zeros(size)
        for r in following.where(F.col("id") < size).select("id", "slope").collect():
            slopes[r.id] = r.slope
        joint = words.sparkSession.createDataFrame([(np.linalg.solve(curvature, -slopes).tolist(),)], "solved array<double>")
        solved = F.get("solved", F.col("id").cast("int"))
        changes = following.crossJoin(F.broadcast(joint)).select(  # one row
            "id", "weight", "last", F.when(F.col("id") < size, solved).otherwise(F.col("change")).alias("change"))
        names = ("weight", "change", "last")
        penalty = np.array(changes.where("id > 0").agg(
            *(F.sum(F.col(a) * F.col(b)) for a in names for b in names)).first(), float).reshape(3, 3)

        single = users.join(following.select("id", "change"), "id").select(
            F.explode("rows").alias("row"), "change").groupBy("row").agg(F.sum("change").alias("rest"))
        change = F.aggregate("joint", F.coalesce("rest", F.lit(0.0)), lambda total, k: total + F.get("solved", k))
        moved = scratch.store(scores.join(single, "row", "left").crossJoin(F.broadcast(joint)).select(  # one row
            *numbered.columns, "score", "last", change.alias("change")), "row-scores")
        scratch.drop(*(table for table in (stored_scores,) if table is not None))
        stored_scores = moved
        mix = _mix(moved, penalty)
        taken = float(mix[0]) * F.col("change") + float(mix[1]) * F.col("last")
        scores = moved.select(*numbered.columns, (F.col("score") + taken).alias("score"), taken.alias("last"))
        weights = changes.select("id", (F.col("weight") + taken).alias("weight"), taken.alias("last"))
    else:
        raise RuntimeError(f"no optimum after {MAX_STEPS} steps")
    scratch.drop(numbered, users, *(table for table in (stored_scores,) if table is not None))
    return stored_weights.join(words, "id", "left").select("word", "weight")


def word_probabilities(pairs: DataFrame, id_col: str, weights: DataFrame) -> DataFrame:
    """``id_col``, ``words`` (their number) and ``probability`` of class 1 for every id in
    ``pairs`` (one row per id and distinct ``word``).  Words without a weight are ignored."""
    intercept = weights.where("word is null").select(F.col("weight").alias("intercept"))
    known = join_with_frequent_apart(pairs, weights.where("word is not null"), "word")
    sums = known.groupBy(id_col).agg(F.sum("weight").alias("sum"))
    counts = pairs.groupBy(id_col).agg(F.count("*").alias("words"))
    margin = F.coalesce("sum", F.lit(0.0)) + F.col("intercept")
    return counts.join(sums, id_col, "left").crossJoin(F.broadcast(intercept)).select(  # one row
        id_col, "words", (1 / (1 + F.exp(-margin))).alias("probability"))
