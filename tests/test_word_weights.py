"""Word weights against Newton's method in numpy, and uneven joins, on rows made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from datataller.operators import joins, word_weights
from datataller.operators.joins import join_with_frequent_apart
from datataller.operators.word_weights import fit_word_weights, word_probabilities
from datataller.plans.churn import customer_words


def test_weights_reach_the_optimum(spark):
    rng = random.Random(1)
    rows = [(i, sorted({"all", *rng.choices([f"w{k}" for k in range(60)], k=8)}), i % 3 == 0 or rng.random() < 0.2)
            for i in range(150)]
    words = sorted({w for _, own, _ in rows for w in own})
    x = np.array([[w in own for w in words] + [True] for _, own, _ in rows], float)
    y = np.array([label for *_, label in rows], float)
    penalty, best = np.diag([1.0] * len(words) + [0.0]), np.zeros(len(words) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ best))
        best -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ best)

    df = spark.createDataFrame([(i, own, int(label)) for i, own, label in rows], "id long, words array<string>, label int")
    weights = fit_word_weights(df)
    found = {r.word: r.weight for r in weights.collect()}
    assert np.allclose([found[w] for w in [*words, None]], best, atol=1e-5)
    pairs = df.select("id", F.explode("words").alias("word")).union(spark.createDataFrame(
        [(0, "unknown"), (999, "unknown")], "id long, word string"))
    scores = {r.id: (r.words, r.probability) for r in word_probabilities(pairs, "id", weights).collect()}
    expected = 1 / (1 + np.exp(-x @ best))
    assert np.allclose([scores[i][1] for i in range(150)], expected, atol=1e-6)
    assert scores[999] == (1, pytest.approx(1 / (1 + np.exp(-best[-1])), abs=1e-6)) and scores[0][0] == len(rows[0][1]) + 1
    with pytest.raises(ValueError):
        fit_word_weights(df.where("label = 1"))


def test_weights_do_not_pass_through_the_driver(spark, monkeypatch):
    monkeypatch.setattr(word_weights, "JOINT", 3, raising=False)
    rng = random.Random(2)
    rows = [(sorted({"all", *rng.choices([f"w{k}" for k in range(6)], k=2)}), int(rng.random() < 0.4)) for _ in range(20)]
    weights = fit_word_weights(spark.createDataFrame([*rows, ([], 1)], "words array<string>, label int"))
    assert weights.inputFiles()
    found = {r.word: r.weight for r in weights.collect()}
    slopes = dict(found) | {None: 0.0}
    for words, label in [*rows, ([], 1)]:
        off = 1 / (1 + np.exp(-sum(found[w] for w in [*words, None]))) - label
        for word in [*words, None]:
            slopes[word] += off
    assert max(map(abs, slopes.values())) < 1e-6


def test_repeats_and_case_of_messages_do_not_matter(spark):
    rows = [(1, "Hola hola QUE tal"), (1, "hola"), (1, None), (2, "a !"), (None, "nadie")]
    found = customer_words(spark.createDataFrame(rows, "customer_id long, message string"))
    assert sorted(map(tuple, found.collect())) == [(1, "hola"), (1, "que"), (1, "tal")]


@pytest.mark.parametrize("frequent", [1, 4, joins.FREQUENT])
def test_uneven_join_equals_plain_join(spark, monkeypatch, frequent):
    monkeypatch.setattr(joins, "FREQUENT", frequent)
    rows = spark.createDataFrame([("hot", i) for i in range(60)] + [(f"k{i % 9}", i) for i in range(40)] + [(None, 1)],
                                 "term string, n long")
    table = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("k1", "a"), ("k2", "a"), ("no", "a")], "term string, label string")
    plain = sorted(map(tuple, rows.join(table, "term").collect()))
    assert sorted(map(tuple, join_with_frequent_apart(rows, table, "term").collect())) == plain and len(plain) > 100
