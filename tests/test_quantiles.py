import numpy as np
import pytest

from datataller.operators.aggregates import describe_numeric
from datataller.operators.ordering import range_parts
from datataller.operators.quantiles import exact_quantiles


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "x long")
    row = exact_quantiles(df, [], "x", [0.25, 0.5, 0.75]).collect()[0]
    assert (row.n, row.q0, row.q1, row.q2) == (4, 1.75, 3.0, 5.5)


@pytest.fixture(params=[True, False])
def merged_parts(spark, request):
    """With and without merging the small ranges that the few test rows fall into."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, True)


def test_grouped_quantiles_match_numpy(spark, merged_parts):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(5):
        vals = rng.integers(0, 50, size=40 + 17 * g).tolist()
        vals += [10_000] * g
        rows += [(g, int(v)) for v in vals]
    rows += [(9, None), (None, 3)]
    df = spark.createDataFrame(rows, "g long, x long")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", [0.1, 0.5, 0.9]).collect()}
    for g in range(5):
        vals = np.array([v for k, v in rows if k == g and v is not None], dtype=float)
        want = np.quantile(vals, [0.1, 0.5, 0.9])
        assert got[g].n == len(vals)
        assert [got[g].q0, got[g].q1, got[g].q2] == pytest.approx(want.tolist())
    assert 9 not in got


def test_describe_single_value_has_null_std(spark):
    df = spark.createDataFrame([(5.0, 1), (float("nan"), 2)], "a double, b long")
    rows = {r.field: r for r in describe_numeric(df).collect()}
    assert rows["a"]["count"] == 1 and rows["a"]["std"] is None and rows["a"]["q50"] == 5.0
    assert rows["b"]["count"] == 2 and rows["b"]["q25"] == 1.25


def test_one_outlier_changes_nothing(spark, merged_parts):
    rng = np.random.default_rng(11)
    vals = rng.normal(0.0, 1.0, size=500).round(3).tolist() + [1e12, -0.5, -0.5, 2.25]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    row = exact_quantiles(df, [], "x", probs).collect()[0]
    want = np.quantile(np.array(vals), probs)
    assert row.n == len(vals)
    assert [row[f"q{i}"] for i in range(len(probs))] == pytest.approx(want.tolist())


def test_values_of_one_group_spread_over_parts(spark):
    # One group, half its values within a hair's breadth, the others over 300 magnitudes.
    values = [1 + i * 1e-12 for i in range(2000)] + [10.0 ** (i * 0.15) for i in range(2000)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        sizes = [r["count"] for r in range_parts(df, ["g", "v"]).groupBy("_part").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert len(sizes) == 4 and max(sizes) < 2000
