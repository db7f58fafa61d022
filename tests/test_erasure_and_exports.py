"""Customers erased from all tables, and CSV exports of different layouts."""

import os

import pytest
from pyspark.sql import functions as F

from datataller.plans import erasure, etl
from datataller.sources.publishing import published
from datataller.sources.tables import read_table


def test_erased_customers_are_gone_and_all_else_stays(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    tables = {name: read_table(spark, folder, name) for name in erasure.CUSTOMER_TABLES}
    known = [r[0] for r in tables["meter_readings"].select("customer_id").distinct().orderBy("customer_id").limit(5).collect()]
    requests = spark.createDataFrame([(i,) for i in [*known, known[0], None, -99]], "customer_id long")
    report = {r.table_name: r for r in erasure.erase_customers(tables, requests, scratch).collect()}
    assert set(report) == set(tables) and report["meter_readings"].customers_removed == 5
    written = published(spark, scratch)[1]
    for name, df in tables.items():
        kept = df.where(~F.coalesce(F.col("customer_id").isin(known), F.lit(False)))
        assert written[name].columns == df.columns
        assert sorted(map(repr, written[name].collect())) == sorted(map(repr, kept.collect()))
        assert report[name].rows_after == kept.count()
    again = erasure.erase_customers({name: written[name] for name in tables}, requests, scratch).collect()
    assert [r.rows_removed for r in again] == [0] * 5 and [r.customers_removed for r in again] == [0] * 5


def test_an_incomplete_erasure_is_not_published(spark):
    rows = spark.createDataFrame([(1,), (2,), (None,)], "customer_id long")
    listed = spark.createDataFrame([(1,)], "customer_id long")
    for wrong in (rows, rows.where("customer_id = 2")):
        with pytest.raises(RuntimeError):
            erasure.erasure_report({"t": rows}, {"t": wrong}, listed)


def test_exports_are_matched_by_their_headers(spark, scratch):
    # made-up exports
    files = {"a b.csv": 'sale_id,city,product,amount\n1,"Uno, Dos",,5\n2,""," x ",\n',
             "c+d.csv": 'channel;"amount";note;sale_id\nweb;7;"two\nlines";3\n',
             "e.csv": "amount\tsale_id\n", "f.csv": ""}
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w") as file:
            file.write(text)
    rows = etl.sales_exports_merge_job(spark, scratch).select("sale_id", "city", "product", "amount", "channel")
    assert sorted(map(tuple, rows.collect())) == [
        (1, "Uno, Dos", None, 5, None), (2, "", " x ", None, None), (3, None, None, 7, "web")]
    assert rows.columns == ["sale_id", "city", "product", "amount", "channel"]
