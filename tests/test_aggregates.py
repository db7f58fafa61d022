from datataller.operators.aggregates import distinct_count, group_mean, group_sum, total_mean, total_sum


def test_missing_values(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", float("nan")), ("b", None), (None, 5.0)], "k string, x double")
    sums = {r.k: r.sum_x for r in group_sum(df, ["k"], "x").collect()}
    means = {r.k: r.mean_x for r in group_mean(df, ["k"], "x").collect()}
    assert sums == {"a": 1.0, "b": 0.0}
    assert means == {"a": 1.0, "b": None}
    assert total_sum(df, "x").collect()[0][0] == 6.0
    assert total_mean(df, "x").collect()[0][0] == 3.0
    assert distinct_count(df, "x").collect()[0][0] == 2


def test_empty_sum_is_zero(spark):
    df = spark.createDataFrame([], "x long")
    assert total_sum(df, "x").collect()[0][0] == 0
