import datetime as dt
import json
import os

from datataller.plans import etl, weather
from datataller.sources.http import http_fetch
from datataller.sources.tables import SCHEMAS


def test_http_fetch_records_errors(spark):
    def transport(url):
        if url.endswith("/ok"):
            return 200, "text/plain; charset=utf-8", b"hello"
        if url.endswith("/missing"):
            return 404, "text/plain", b"nope"
        raise TimeoutError("no answer")

    urls = spark.createDataFrame([(1, "http://x.invalid/ok"), (2, "http://x.invalid/missing"),
                                  (3, "http://x.invalid/slow")], "id long, url string")
    got = {r.id: r for r in http_fetch(urls, "url", transport=transport, partitions=2).collect()}
    assert got[1].status == 200 and got[1].error is None and bytes(got[1].body) == b"hello"
    assert got[2].status == 404 and got[2].error == "http status 404"
    assert got[3].status is None and "TimeoutError" in got[3].error


def test_each_location_is_asked_once(spark, scratch):
    os.mkdir(f"{scratch}/requests")

    def transport(url):  # made-up replies; every request leaves a file
        with open(f"{scratch}/requests/{os.urandom(8).hex()}", "w") as f:
            f.write(url)
        if "latitude=2.0" in url:
            return 500, "text/plain", b"broken"
        body = {"current_weather": {"temperature": 20.5, "windspeed": 3, "winddirection": 90, "time": "2024-01-01T12:00"}}
        return 200, "application/json", json.dumps(body).encode()

    places = [(i, f"place {i}", float(i), 5.0, 0.0, i != 3) for i in range(1, 5)]
    locs = spark.createDataFrame(places, SCHEMAS["weather_locations"])
    source = weather.web_replies("https://weather.invalid/v1", transport, partitions=2)
    table = weather.weather_refresh(locs, source, f"{scratch}/replies", f"{scratch}/csv")
    again = weather.weather_of_stored_replies(locs, f"{scratch}/replies")
    for found in (table, table, again):
        assert sorted((r.location_id, r.status, r.temperature, r.error) for r in found.collect()) == [
            (1, 200, 20.5, None), (2, 500, None, "http status 500"), (4, 200, 20.5, None)]
    assert len(os.listdir(f"{scratch}/requests")) == 3


def test_malformed_sales_go_to_quarantine(spark, scratch):
    good = '1,"Ana, B",,Libro,2024-01-02,5,2024-01-03T04:05:06.000007'
    bad = {"2,Ana,X,Libro,2024-01-02,n/d,2024-01-03T04:05:06.000007": "a value does not fit its column",
           "3,Ana,X,Libro,2024-02-30,5,2024-01-03T04:05:06.000007": "a value does not fit its column",
           "4,Ana,X,Libro,2024-01-02,5": "not 7 fields", "5,Ana,X,Libro,2024-01-02,5,2024-01-03T04:05:06.000007,x": "not 7 fields"}
    with open(f"{scratch}/in.csv", "w") as f:
        f.write("\n".join([",".join(SCHEMAS["retail_sales"].names), good, *bad, good]) + "\n")
    clean = etl.sales_import(spark, f"{scratch}/in.csv", f"{scratch}/clean", f"{scratch}/quarantine")
    row = (1, "Ana, B", None, "Libro", dt.date(2024, 1, 2), 5, dt.datetime(2024, 1, 3, 4, 5, 6, 7))
    assert [tuple(r) for r in clean.collect()] == [row, row]
    assert {r.raw_record: r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == bad
