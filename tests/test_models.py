import math
from fractions import Fraction

import pytest

from datataller.operators.bayes import naive_bayes_fit, naive_bayes_predict
from datataller.operators.logistic import logistic_fit, logistic_predict
from datataller.operators.split import train_test_split
from datataller.operators.text import term_counts, vocabulary


def test_logistic_check_case(spark):
    x2 = [10, 40, 20, 60, 30, 80, 50, 70]
    y = [0, 0, 1, 0, 1, 0, 1, 1]
    df = spark.createDataFrame([(i + 1, x2[i], y[i]) for i in range(8)], "x1 long, x2 long, y long")
    w = {r.feature: r.weight for r in logistic_fit(df, ["x1", "x2"], "y").collect()}
    assert w["x1"] == pytest.approx(1.31379, abs=1e-5)
    assert w["x2"] == pytest.approx(-0.10979, abs=1e-5)
    assert w["intercept"] == pytest.approx(-0.97341, abs=1e-5)
    pred = logistic_predict(df, w).where("prediction = y").count()
    assert pred == 8


def test_logistic_single_class_fails(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "x double, y long")
    with pytest.raises(ValueError):
        logistic_fit(df, ["x"], "y")


def test_split_exact_and_partition_independent(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 11)], "id long")
    for parts in (1, 3, 7):
        got = sorted(r.id for r in train_test_split(df.repartition(parts), "id").where("is_test").collect())
        assert got == [5, 6, 8]


def test_naive_bayes_priors_are_unsmoothed(spark):
    rows = [(1, "pago pago tarjeta", "cobro"), (2, "Pago atrasado", "cobro"),
            (3, "tarjeta y recibo", "cobro"), (4, "señal caída", "red")]
    train = spark.createDataFrame(rows, "id long, text string, label string")
    counts = term_counts(train, "id", "text")
    vocab = vocabulary(train, "id", "text")
    assert vocab.count() == 6
    model = naive_bayes_fit(train, counts, vocab, "id", "label")
    assert model.term_stats.storageLevel.useMemory  # added up once for all predictions
    new = spark.createDataFrame([(10, "pago urgente"), (11, "zzz"), (12, "señal recibo")], "id long, text string")
    new_counts = term_counts(new, "id", "text").join(vocab.select("term"), "term", "left_semi")
    pred = {r.id: r for r in naive_bayes_predict(new, new_counts, model, "id").collect()}
    assert pred[10].predicted == "cobro" and pred[11].predicted == "cobro"
    assert pred[12].predicted == "cobro"
    # posterior share of the predicted class for "señal recibo" is 192/361
    cobro = pred[12].score
    red = math.log(Fraction(1, 4)) + math.log(Fraction(2, 8)) + math.log(Fraction(1, 8))
    share = math.exp(cobro) / (math.exp(cobro) + math.exp(red))
    assert share == pytest.approx(192 / 361)
