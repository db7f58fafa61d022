"""Loads and merges: replays, reordering and restarts change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from datataller.plans import readings, sales, star, weather
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark


def test_fact_merge_replayed_and_reordered(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    src = sales.sales(spark, folder)
    log = f"{scratch}/facts"
    day = F.to_date("loaded_at")
    days = sorted(r[0] for r in src.select(day).distinct().collect())
    late_half, early_half = days[len(days) // 2:], days[: len(days) // 2]
    # newest batches first, then the older ones, then one batch again
    sales.merge_sales_delivery(src.where(day.isin(late_half)), log)
    sales.merge_sales_delivery(src.where(day.isin(early_half)), log, "early")
    sales.merge_sales_delivery(src.where(day.isin(early_half)), log, "early")
    sales.merge_sales_delivery(src.where(day == days[len(days) // 2]), log)
    got = sales.current_facts(spark, log)
    assert_same(rows_of_spark(got), rows_of_duck(duck(folder), sales.SALES_LATEST_VERSIONS_SQL))


def test_current_weather_replay(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    src, locs = weather.responses(spark, folder), weather.locations(spark, folder)
    log = f"{scratch}/current"
    day = F.to_date("fetched_at")
    weather.merge_current_weather(src.where(day >= "2024-06-01"), log)
    weather.merge_current_weather(src, log)
    weather.merge_current_weather(src.where(day < "2024-01-01"), log)
    got = weather.current_weather(spark, log, locs)
    assert_same(rows_of_spark(got), rows_of_duck(duck(folder), weather.CURRENT_WEATHER_TABLE_SQL))


def test_readings_load_restart(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    src = readings.readings(spark, folder)
    target, progress = f"{scratch}/readings", f"{scratch}/progress"
    key = F.date_trunc("quarter", "received_at")
    quarters = sorted(r[0] for r in src.select(key).distinct().collect())
    # a first run that stops after two batches, one batch loaded again
    # without its progress record (as if the run died after writing data)
    readings.incremental_readings_load(spark, src.where(key < quarters[2]), key, target, progress)
    readings.load_readings_batch(spark, src.where(key == quarters[2]), target)
    got = readings.incremental_readings_load(spark, src, key, target, progress)
    assert_same(rows_of_spark(got), rows_of_duck(duck(folder), readings.METER_READINGS_LOAD_SQL))
    parts = {p for p in os.listdir(target) if p.startswith("read_month=")}
    assert len(parts) == got.select("read_month").distinct().count()


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_two_deliveries_of_one_day_are_both_kept(spark, data_root, scratch, order):
    folder = os.path.join(data_root, "odd")
    con = duck(folder)

    src = sales.sales(spark, folder)
    for part in order:
        sales.merge_sales_delivery(src.where(F.pmod(F.xxhash64("sale_id", "loaded_at"), F.lit(2)) == part), f"{scratch}/facts")
    assert_same(rows_of_spark(sales.current_facts(spark, f"{scratch}/facts")),
                rows_of_duck(con, sales.SALES_LATEST_VERSIONS_SQL))

    replies, locs = weather.responses(spark, folder), weather.locations(spark, folder)
    for part in order:
        weather.merge_current_weather(replies.where(F.col("response_id") % 2 == part), f"{scratch}/current")
    assert_same(rows_of_spark(weather.current_weather(spark, f"{scratch}/current", locs)),
                rows_of_duck(con, weather.CURRENT_WEATHER_TABLE_SQL))

    meter, year = readings.readings(spark, folder), F.date_trunc("year", F.col("received_at"))
    places = f"{scratch}/readings", f"{scratch}/progress"
    readings.incremental_readings_load(spark, meter.where(F.col("reading_id") % 2 == order[0]), year, *places)
    loaded = readings.incremental_readings_load(spark, meter, year, *places)
    assert_same(rows_of_spark(loaded), rows_of_duck(con, readings.METER_READINGS_LOAD_SQL))


def test_late_versions_take_their_place_in_the_history(spark, data_root, scratch):
    folder, log = os.path.join(data_root, "odd"), f"{scratch}/history"
    src = sales.sales(spark, folder)
    late = F.pmod(F.xxhash64("sale_id", "loaded_at"), F.lit(3)) == 0
    sales.merge_sales_history(src.where(~late), log, "first")
    sales.merge_sales_history(src.where(late), log)
    sales.merge_sales_history(src.where(~late), log, "first")
    assert_same(rows_of_spark(sales.sales_history(spark, log)), rows_of_duck(duck(folder), sales.SALES_HISTORY_SQL))


def test_star_members_keep_their_keys(spark, scratch):
    columns = "sale_id long, customer_name string, city string, product string, sale_date date, amount long"
    names = [(1, "Ana", " Ciudad  Uno", "Libro"), (2, "ANA ", "ciudad uno", None), (3, "Aná", "Dos", "  ")]
    later = [*names, (4, "Aaron", "DOS", "libro"), (5, None, "Antes", "Copa")]

    def load(rows):
        df = spark.createDataFrame([(*row, None, 1) for row in rows], columns)
        return {r.sale_id: (r.customer_key, r.city_key, r.product_key) for r in star.star_load(df, "own_star", scratch).collect()}

    first, second = load(names), load(later)
    assert {i: second[i] for i in first} == first == load(names)
    members = [len({keys[k] for keys in second.values()}) for k in range(3)]
    assert members == [4, 3, 3] and first[1][:2] == first[2][:2] and first[2][2] == first[3][2] and second[4][2] == first[1][2]
    assert [spark.table(f"own_star_{name}").count() for name in star.DIMENSIONS] == members
