"""L2-regularised logistic regression solved by Newton's method.

The objective is ``1/2 |w|^2 + C * sum(log(1 + exp(-y (w.x + b))))`` with an
unpenalised intercept ``b`` and unscaled features.  Each Newton step is one
distributed aggregation of the gradient and the (d+1)x(d+1) Hessian; only
those few numbers reach the driver, which solves the small linear system.
A backtracking line search keeps every step a descent step, so the optimum
(unique because of the penalty) is reached to machine precision.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _softplus(z: Column) -> Column:
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def _sums(data: DataFrame, theta: np.ndarray, d: int) -> tuple[float, np.ndarray, np.ndarray, float, float]:
    xs = [F.col(f"_x{j}") for j in range(d)] + [F.lit(1.0)]
    margin = sum((F.lit(float(theta[j])) * xs[j] for j in range(d + 1)), F.lit(0.0))
    p = 1.0 / (1.0 + F.exp(-margin))
    t = F.col("_t")
    y = 2.0 * t - 1.0
    r = p - t
    wgt = p * (1.0 - p)
    aggs = [F.sum(_softplus(-y * margin)).alias("loss"), F.count(F.lit(1)).alias("n"),
            F.sum(t).alias("pos")]
    aggs += [F.sum(r * xs[j]).alias(f"g{j}") for j in range(d + 1)]
    aggs += [F.sum(wgt * xs[j] * xs[k]).alias(f"h{j}_{k}")
             for j in range(d + 1) for k in range(j, d + 1)]
    row = data.agg(*aggs).collect()[0]
    g = np.array([row[f"g{j}"] for j in range(d + 1)], dtype=float)
    h = np.zeros((d + 1, d + 1))
    for j in range(d + 1):
        for k in range(j, d + 1):
            h[j, k] = h[k, j] = row[f"h{j}_{k}"]
    return float(row["loss"]), g, h, float(row["n"]), float(row["pos"])


def logistic_fit(df: DataFrame, features: Sequence[str], label: str, c: float = 1.0,
                 max_iter: int = 100, tol: float = 1e-10) -> DataFrame:
    """Fit and return ``(feature, weight)`` rows, the last named
    ``intercept``.  ``label`` holds 0/1.  Raises ``ValueError`` when the
    training rows hold a single class."""
    features = list(features)
    d = len(features)
    data = df.select(*[F.col(f).cast("double").alias(f"_x{j}") for j, f in enumerate(features)],
                     F.col(label).cast("double").alias("_t")).where(F.col("_t").isNotNull())
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        theta = np.zeros(d + 1)
        penalty = np.eye(d + 1)
        penalty[d, d] = 0.0

        def objective(loss: float, th: np.ndarray) -> float:
            return 0.5 * float(th[:d] @ th[:d]) + c * loss

        loss, g, h, n, pos = _sums(data, theta, d)
        if n == 0 or pos == 0 or pos == n:
            raise ValueError("training rows hold a single class")
        f_cur = objective(loss, theta)
        for _ in range(max_iter):
            grad = penalty @ theta + c * g
            hess = penalty + c * h
            step = np.linalg.solve(hess, -grad)
            decrement = float(-grad @ step)
            if (decrement / 2.0 <= 1e-13 * max(1.0, abs(f_cur))
                    or np.abs(step).max() <= tol * (1.0 + np.abs(theta).max())):
                # The decrease left is below the rounding of the sums, so
                # the quadratic model is exact here: take its last step.
                theta = theta + step
                break
            s, accepted = 1.0, False
            while s >= 1e-10:
                cand = theta + s * step
                loss_c, g_c, h_c, _, _ = _sums(data, cand, d)
                f_c = objective(loss_c, cand)
                if f_c <= f_cur - 1e-4 * s * decrement:
                    accepted = True
                    break
                s *= 0.5
            if not accepted:
                # No step lowers the objective beyond rounding noise (sums
                # are added in partition order): theta is the optimum.
                break
            theta, f_cur, g, h = cand, f_c, g_c, h_c
    finally:
        data.unpersist()
    spark = df.sparkSession
    rows = [(f, float(theta[j])) for j, f in enumerate(features)] + [("intercept", float(theta[d]))]
    return spark.createDataFrame(rows, "feature string, weight double")


def weights_dict(weights: DataFrame) -> dict[str, float]:
    """The fitted weights as a dictionary (a handful of numbers)."""
    return {r.feature: r.weight for r in weights.collect()}


def logistic_margin(weights: dict[str, float]) -> Column:
    """``w.x + b`` as a column expression over the feature columns."""
    expr = F.lit(weights.get("intercept", 0.0))
    for name, w in weights.items():
        if name != "intercept":
            expr = expr + F.lit(w) * F.col(name).cast("double")
    return expr


def logistic_predict(df: DataFrame, weights: DataFrame | dict[str, float]) -> DataFrame:
    """Add ``margin``, ``probability`` and ``prediction`` (1 when the margin
    is positive)."""
    w = weights if isinstance(weights, dict) else weights_dict(weights)
    m = logistic_margin(w)
    return (df.withColumn("margin", m)
            .withColumn("probability", 1.0 / (1.0 + F.exp(-F.col("margin"))))
            .withColumn("prediction", (F.col("margin") > 0).cast("bigint")))
