"""Streaming jobs over landing folders built here, stopped and restarted."""

import datetime as dt

from pyspark.sql import functions as F

from datataller.sources.tables import SCHEMAS
from datataller.streaming import readings as stream_readings

T0 = dt.datetime(2024, 3, 1, 10, 0)


def land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def reading(rid, town, kwh, day, late_days=0):
    read = T0 + dt.timedelta(days=day)
    return (rid, 1, town, "Marzo", kwh, read, read + dt.timedelta(days=late_days, hours=1))


def test_daily_consumption_counts_each_reading_once(spark, scratch):
    schema = SCHEMAS["meter_readings"]
    land(spark, [reading(1, "A", 5, 0), reading(2, "A", None, 0), reading(3, "B", 7, 1),
                 reading(1, "A", 5, 0)], schema, f"{scratch}/landing/b1")
    stream_readings.daily_consumption_stream(spark, f"{scratch}/landing", f"{scratch}/ck", f"{scratch}/out")
    # restart with a late reading for day 0, a re-delivery and a null town
    land(spark, [reading(4, "A", 2, 0, late_days=30), reading(3, "B", 7, 1), reading(5, None, 1, 1)],
         schema, f"{scratch}/landing/b2")
    stream_readings.daily_consumption_stream(spark, f"{scratch}/landing", f"{scratch}/ck", f"{scratch}/out")
    got = {(r.town, str(r.day)): (r.readings, r.kwh)
           for r in stream_readings.daily_consumption(spark, f"{scratch}/out").collect()}
    assert got == {("A", "2024-03-01"): (3, 7), ("B", "2024-03-02"): (1, 7)}


def sale(sid, city, amount, loaded_day):
    return (sid, "Ana", city, "Libro", dt.date(2024, 1, 1), amount, T0 + dt.timedelta(days=loaded_day))


def test_hours_close_after_the_allowed_lateness(spark, scratch):
    def run():
        stream_readings.hourly_consumption_stream(spark, f"{scratch}/landing", f"{scratch}/ck", f"{scratch}/out")

    schema = SCHEMAS["meter_readings"]
    land(spark, [reading(1, "A", 5, 0), reading(2, "A", 2, 0), reading(3, "A", 1, 60)], schema, f"{scratch}/landing/b1")
    run()
    # day 0 is closed by now, so the late reading is dropped; day 60 closes next
    land(spark, [reading(4, "A", 9, 0, late_days=61), reading(5, "A", 3, 60), reading(6, "A", 4, 120)], schema,
         f"{scratch}/landing/b2")
    run()
    found = {str(r.hour_start)[:10]: r.kwh for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert found == {"2024-03-01": 7, "2024-04-30": 4}
