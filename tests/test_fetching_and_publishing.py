"""Repeated requests and tables published together; URLs and replies are made up for the test."""

import pytest
from pyspark.sql import functions as F

from datataller.plans import sales
from datataller.sources.publishing import publish, published

CARD = '<article class="product_pod"><h3><a title="A, &quot;B&quot;">A</a></h3><p class="price_color">£1</p></article>'


class Stopped(Exception):
    pass


def test_tables_are_published_together_or_not_at_all(spark, scratch):
    rows = [(1, "a", "X", "p", "2024-01-01", 5, "2024-01-02"), (1, "a", "X", "p", "2024-01-01", 7, "2024-01-03"),
            (2, "b", None, "p", "2024-01-01", 9, "2024-01-02"), (3, "b", "Y", "p", "2024-01-01", None, "2024-01-02")]
    df = spark.createDataFrame(rows, "sale_id long, customer_name string, city string, product string, sale_date string, "
                                     "amount long, loaded_at string").withColumns(
        {"sale_date": F.to_date("sale_date"), "loaded_at": F.to_timestamp_ntz("loaded_at")})

    def readers_find():
        name, tables = published(spark, scratch)
        return name, {t: sorted(map(tuple, d.select(*cols).collect())) for t, d in tables.items()
                      for cols in [["sale_id", "amount"] if t == "sales" else ["city", "total_amount"]]}

    def broken(written):
        assert written["sales"].count() == 1
        raise RuntimeError("made up for the test")

    assert readers_find() == (None, {})
    publish(spark, scratch, sales.warehouse_tables(df), "first")
    first = ("first", {"sales": [(1, 7), (2, 9), (3, None)], "summary": [("X", 7), ("Y", 0)]})
    assert readers_find() == first
    with pytest.raises(RuntimeError):
        publish(spark, scratch, sales.warehouse_tables(df.where("sale_id = 1")) | {"summary": broken}, "second")
    assert readers_find() == first
    publish(spark, scratch, sales.warehouse_tables(df.where("sale_id = 1")), "second")
    assert readers_find() == ("second", {"sales": [(1, 7)], "summary": [("X", 7)]})
