"""Chart-ready series behind the dashboards, and the pre-load preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datataller.operators.aggregates import mean_by_month
from datataller.operators.ranking import head_rows
from datataller.operators.reports import chart_series
from datataller.sources.tables import read_table


def sales_by_city_series(sales: DataFrame) -> DataFrame:
    """Bar series: total amount per non-null city, in city order."""
    return chart_series(sales, "city", "amount", "sum").withColumn("amount", F.col("amount").cast("bigint"))


SALES_BY_CITY_SERIES_SQL = """
SELECT city, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount FROM retail_sales
WHERE city IS NOT NULL GROUP BY city
"""


def sales_by_city_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_by_city_series(read_table(spark, base_dir, "retail_sales"))


def daily_sales_series(sales: DataFrame) -> DataFrame:
    """Line series: total amount per sale day, in date order."""
    return chart_series(sales, "sale_date", "amount", "sum").withColumn("amount", F.col("amount").cast("bigint"))


DAILY_SALES_SERIES_SQL = """
SELECT sale_date, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount FROM retail_sales GROUP BY sale_date
"""


def daily_sales_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_sales_series(read_table(spark, base_dir, "retail_sales"))


def purchases_by_customer_series(profiles: DataFrame) -> DataFrame:
    """One bar per customer: its purchases, in customer order."""
    return chart_series(profiles, "customer_id", "purchases")


PURCHASES_BY_CUSTOMER_SERIES_SQL = "SELECT customer_id, purchases FROM customer_profiles"


def purchases_by_customer_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchases_by_customer_series(read_table(spark, base_dir, "customer_profiles"))


def consumption_by_month_series(meter: DataFrame) -> DataFrame:
    """Mean kWh per month label with its calendar number, in calendar order."""
    return (mean_by_month(meter, "month", "kwh", "mean_kwh")
            .select("month", "month_order", "mean_kwh").orderBy("month_order", "month"))


CONSUMPTION_BY_MONTH_SERIES_SQL = """
SELECT month, CAST(list_position(['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto',
       'septiembre', 'octubre', 'noviembre', 'diciembre'],
       lower(regexp_replace(month, '^\\s+|\\s+$', '', 'g'))) AS INTEGER) AS month_order, avg(kwh) AS mean_kwh
FROM meter_readings WHERE month IS NOT NULL GROUP BY month
"""


def consumption_by_month_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return consumption_by_month_series(read_table(spark, base_dir, "meter_readings"))


def sales_head_rows(sales: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` raw sales rows by sale id (then load time)."""
    return head_rows(sales, [F.col("sale_id"), F.col("loaded_at")], n)


SALES_HEAD_ROWS_SQL = "SELECT * FROM retail_sales ORDER BY sale_id, loaded_at LIMIT 5"


def sales_head_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_head_rows(read_table(spark, base_dir, "retail_sales"))
