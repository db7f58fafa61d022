"""Customers scored by how recently, how often and for how much they buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datataller.functions.text import strip_outer_space
from datataller.operators.ordering import global_positions
from datataller.plans.sales import SALES_LATEST_VERSIONS_SQL, sales, sales_latest_versions
from datataller.session import stored

# Each score and the column that it ranks.
SCORES = {"recency": "last_sale", "frequency": "sales", "value": "amount"}


def with_fifths(df: DataFrame, column: str, key: str, out: str) -> DataFrame:
    """Adds ``out``, 1 to 5 by the share of rows with a smaller ``column``; equal values get
    equal scores.  ``key`` is unique, so that rows with equal values can be dealt apart."""
    placed = global_positions(df.select(column, key), [column, key], out="_place")
    scores = placed.groupBy(column).agg(
        (1 + F.floor(5 * (F.min("_place") - 1) / F.max("_total"))).cast("int").alias(out))
    return df.join(scores, column)


def customer_value_segments(df: DataFrame) -> DataFrame:
    """One row per customer of the current sales, spelling variants of a name in case and
    white space merged: latest sale, number and total of sales, and the three scores."""
    name = F.lower(F.regexp_replace(strip_outer_space("customer_name"), r"\s+", " "))
    customers = (sales_latest_versions(df).withColumn("customer", name).where("customer <> ''").groupBy("customer")
                 .agg(F.max("sale_date").alias("last_sale"), F.count("*").alias("sales"),
                      F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")))
    customers = stored(customers, "customers")
    for score, column in SCORES.items():
        customers = with_fifths(customers, column, "customer", score)
    return customers.select("customer", "last_sale", "sales", "amount", *SCORES)


CUSTOMER_VALUE_SEGMENTS_SQL = f"""
WITH c AS (SELECT lower(regexp_replace(trim(customer_name), '\\s+', ' ', 'g')) AS customer, max(sale_date) AS last_sale,
                  count(*) AS sales, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
           FROM ({SALES_LATEST_VERSIONS_SQL}) WHERE trim(customer_name) <> '' GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_sale) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INTEGER) AS value
FROM c
"""


def customer_value_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_value_segments(sales(spark, base_dir))
