"""The churn model against an independent Newton solution in NumPy."""

import os

import numpy as np
import pandas as pd
import pytest

from datataller.plans import churn

FEATURES = ["age", "tenure_months", "service_usage", "monthly_payment"]


def newton(x, y, c=1.0):
    xb = np.hstack([x, np.ones((len(x), 1))])
    theta = np.zeros(xb.shape[1])
    pen = np.eye(xb.shape[1])
    pen[-1, -1] = 0
    for _ in range(200):
        p = 1 / (1 + np.exp(-xb @ theta))
        g = pen @ theta + c * xb.T @ (p - y)
        h = pen + c * (xb * (p * (1 - p))[:, None]).T @ xb
        step = np.linalg.solve(h, g)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return theta


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_weights_and_accuracy(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    df = churn.churn_records(spark, folder)
    split = {r.customer_id: r.is_test for r in churn.holdout_split(df).collect()}
    pdf = pd.read_parquet(os.path.join(folder, "churn_records.parquet"))
    pdf["is_test"] = pdf.customer_id.map(split)
    assert pdf.is_test.sum() == -(-len(pdf) * 3 // 10)
    train = pdf[~pdf.is_test]
    theta = newton(train[FEATURES].to_numpy(float), train.churn.to_numpy(float))
    weights = {r.feature: r.weight for r in churn.churn_model_weights(df).collect()}
    got = np.array([weights[f] for f in FEATURES] + [weights["intercept"]])
    assert np.allclose(got, theta, rtol=1e-6, atol=1e-8)
    test = pdf[pdf.is_test]
    margin = test[FEATURES].to_numpy(float) @ theta[:-1] + theta[-1]
    acc = float(((margin > 0).astype(int) == test.churn.to_numpy()).mean())
    ev = churn.churn_model_evaluation(df).collect()[0]
    assert ev.test_rows == len(test) and ev.train_rows == len(train)
    assert ev.accuracy == pytest.approx(acc)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_probability_deciles_match_sorted_scores(spark, data_root, sf):
    df = churn.churn_records(spark, os.path.join(data_root, sf))
    weights = churn.churn_model_weights(df)
    scored = churn.churn_scoring(df, weights).where("is_test").toPandas()
    scored = scored.sort_values(["probability", "customer_id"]).reset_index(drop=True)
    n = len(scored)
    scored["decile"] = (np.arange(n) * 10) // n + 1
    want = scored.groupby("decile").agg(customers=("churn", "size"), churned=("churn", "sum"),
                                        mean_probability=("probability", "mean"),
                                        min_probability=("probability", "min"),
                                        max_probability=("probability", "max"))
    got = churn.churn_probability_deciles(df, weights).toPandas().set_index("decile").sort_index()
    assert list(got.index) == list(want.index)
    assert got.customers.tolist() == want.customers.tolist()
    assert got.churned.tolist() == want.churned.tolist()
    assert got.churn_rate.tolist() == pytest.approx((want.churned / want.customers).tolist())
    for c in ["mean_probability", "min_probability", "max_probability"]:
        assert got[c].tolist() == pytest.approx(want[c].tolist())
