"""Jobs write to the places they are given, and parsers reject what they cannot read."""

import os

import pytest
from pyspark.sql import functions as F

from datataller import __main__ as runner
from datataller import session
from datataller.functions.weather import weather_fields
from datataller.plans import messages


@pytest.mark.parametrize("job", ["consumption_etl", "weather_ingest"])
def test_csv_goes_to_the_named_folder(spark, data_root, scratch, job):
    runner.main([job, os.path.join(data_root, "sf0.001"), f"{scratch}/out", "--set", f"csv_dir={scratch}/csv"])
    rows = spark.read.parquet(f"{scratch}/out").count()
    assert rows and spark.read.option("multiLine", True).option("header", True).option("escape", '"').csv(f"{scratch}/csv").count() == rows


def test_warehouse_tables_have_the_given_names(spark, data_root, scratch):
    runner.main(["warehouse_load", os.path.join(data_root, "sf0.001"), f"{scratch}/out",
                 "--set", "fact_table=own_facts", "--set", "summary_table=own_summary"])
    assert spark.table("own_summary").count() == spark.read.parquet(f"{scratch}/out").count()
    assert spark.table("own_facts").count() > 0


def test_unknown_option_is_refused(data_root, scratch):
    with pytest.raises(SystemExit):
        runner.main(["sales_preview", data_root, scratch, "--set", "csv_dir=x"])


def test_saved_model_routes_like_the_fitted_one(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    routes = {r.message_id: r.category for r in messages.message_routing_job(spark, folder, f"{scratch}/model").collect()}
    vocab, model = messages.load_message_model(spark, f"{scratch}/model")
    new = messages.unlabelled(messages.messages(spark, folder))
    assert {r.message_id: r.category for r in messages.classify_text(new, vocab, model).collect()} == routes
    assert 0 < spark.read.parquet(f"{scratch}/model/accuracy").first()["accuracy"] <= 1


def test_counts_of_a_message_stay_together(spark):
    rows = [(i, f"palabra{i % 7} otra{i % 5} tercera cuarta", "ab"[i % 2] if i % 3 else None) for i in range(60)]
    fitted = messages.fit_message_model(spark.createDataFrame(rows, "message_id long, message string, category string"))
    places = fitted.counts.select("message_id", F.spark_partition_id()).distinct()
    assert places.count() == 60 and fitted.counts.count() == 240
    fitted.release()


def test_text_after_a_reply_is_malformed(spark):
    good = '{"current_weather":{"temperature":1.5,"windspeed":2,"winddirection":90,"time":"2024-01-01T00:15"}}'
    df = spark.createDataFrame([(good,), (good + " trailing",), (good + "," + good,), (f" {good}\n",)], "body string")
    found = [r.e for r in df.select(weather_fields(F.lit(200), "body").getField("error").alias("e")).collect()]
    assert found == [None, "malformed json", "malformed json", None]


def test_cluster_without_shared_folder_is_refused():
    class Conf:
        def get(self, name, default=None):
            return {"spark.master": "yarn"}.get(name, default)

    class Session:
        conf = Conf()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_root(Session())
