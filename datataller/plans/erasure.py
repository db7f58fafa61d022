"""Requests to be forgotten: customers removed from every table that knows them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datataller.session import fresh_path, stored
from datataller.sources.publishing import Builder, publish, published
from datataller.sources.tables import read_table

CUSTOMER_TABLES = ["customer_profiles", "customer_usage", "churn_records", "meter_readings", "support_messages"]
REPORT = "erasure_report"


def erasure_report(before: dict[str, DataFrame], after: dict[str, DataFrame], listed: DataFrame) -> DataFrame:
    """One row per table: its rows before and after, those removed and their customers.
    Raises an error if a row of a listed customer is left, or another one is missing.

    Rows are counted by customer before they meet the list, so a customer with
    very many rows is no hot spot."""
    spark = listed.sparkSession
    counts = "table_name string, customer_id long, before long, after long"
    rows = spark.createDataFrame([(name, None, 0, 0) for name in before], counts)  # tables may be empty
    for tables, here in ((before, (1, 0)), (after, (0, 1))):
        for name in before:
            rows = rows.union(tables[name].select(F.lit(name), "customer_id", *(F.lit(n).cast("long") for n in here)))
    customers = rows.groupBy("table_name", "customer_id").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    marked = customers.join(listed.withColumn("listed", F.lit(True)), "customer_id", "left")
    removed, left = (F.coalesce(F.sum(F.when(F.col("listed"), F.col(name))), F.lit(0)) for name in ("before", "after"))
    found = marked.groupBy("table_name").agg(
        F.sum("before").alias("rows_before"), removed.alias("rows_removed"), F.sum("after").alias("rows_after"),
        F.count(F.when(F.col("listed") & (F.col("before") > 0), True)).alias("customers_removed"), left.alias("left"))
    found = found.collect()  # one row per table
    for row in found:
        if row["left"] or row.rows_before != row.rows_removed + row.rows_after:
            raise RuntimeError(f"{row.table_name} is not as it should be after the erasure: {row}")
    return spark.createDataFrame([row[:-1] for row in found], "table_name string, rows_before long, rows_removed long, "
                                                              "rows_after long, customers_removed long")


def erase_customers(tables: dict[str, DataFrame], requests: DataFrame, root: str, name: str = "erasure") -> DataFrame:
    """Publishes ``tables`` under ``root`` without the rows of the customers in
    ``requests`` and returns what was removed, one row per table.

    All other rows stay as they are, those without ``customer_id`` too.  The tables are
    checked and only then published together, so a run that stops can be run again.
    ``published(spark, root)`` gives them and the report.  The files read, and earlier
    releases under ``root``, still hold the erased rows: delete them once nobody reads
    them any more.
    """
    listed = stored(requests.select(F.col("customer_id").cast("long")).where("customer_id is not null").distinct(), "erasure-list")

    def without(df: DataFrame) -> Builder:
        return lambda written: df.join(listed, "customer_id", "left_anti").select(*df.columns)

    builders = {table: without(df) for table, df in tables.items()}
    builders[REPORT] = lambda written: erasure_report(tables, written, listed)
    publish(listed.sparkSession, root, builders, name)
    return published(listed.sparkSession, root)[1][REPORT]


def customer_erasure_job(spark: SparkSession, base_dir: str, requests: DataFrame | None = None,
                         root: str | None = None) -> DataFrame:
    """``requests`` holds the ``customer_id`` of those to erase, by default the table
    ``erasure_requests`` beside the others; ``root`` is where the new tables go, a
    new folder by default."""
    if requests is None:
        requests = spark.read.parquet(f"{base_dir.rstrip('/')}/erasure_requests.parquet")
    tables = {name: read_table(spark, base_dir, name) for name in CUSTOMER_TABLES}
    return erase_customers(tables, requests, root or fresh_path(spark, "customer_erasure"))
