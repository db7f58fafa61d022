"""Customer master reports: headline KPIs, profiles, per-city quartiles and
customers missing from the churn data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datataller.operators.aggregates import describe_numeric
from datataller.operators.quantiles import exact_quantiles
from datataller.operators.reports import kpi_table
from datataller.plans.readings import readings_dedup
from datataller.session import fresh_path
from datataller.sources.tables import read_table

PROFILE_FIELDS = ["customer_id", "age", "purchases", "total_value"]


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_profiles")


def customer_kpi_table(df: DataFrame) -> DataFrame:
    """Headline figures as ``(metric, value)`` rows from a single pass."""
    both = F.col("purchases").isNotNull() & F.col("total_value").isNotNull()
    paired_purchases = F.sum(F.when(both, F.col("purchases")))
    paired_value = F.sum(F.when(both, F.col("total_value")))
    return kpi_table(df, [
        ("customers", F.count(F.lit(1))),
        ("total_purchases", F.coalesce(F.sum("purchases"), F.lit(0))),
        ("total_value", F.coalesce(F.sum("total_value"), F.lit(0))),
        ("mean_purchases", F.avg("purchases")),
        ("mean_value_per_purchase",
         F.when(F.coalesce(paired_purchases, F.lit(0)) != 0, paired_value / paired_purchases)),
        ("cities", F.count_distinct("city")),
    ])


CUSTOMER_KPI_TABLE_SQL = """
SELECT 'customers' AS metric, CAST(count(*) AS DOUBLE) AS value FROM customer_profiles
UNION ALL SELECT 'total_purchases', CAST(coalesce(sum(purchases), 0) AS DOUBLE) FROM customer_profiles
UNION ALL SELECT 'total_value', CAST(coalesce(sum(total_value), 0) AS DOUBLE) FROM customer_profiles
UNION ALL SELECT 'mean_purchases', avg(purchases) FROM customer_profiles
UNION ALL SELECT 'mean_value_per_purchase',
  CASE WHEN coalesce(sum(purchases), 0) <> 0 THEN sum(total_value) / sum(purchases) END
  FROM customer_profiles WHERE purchases IS NOT NULL AND total_value IS NOT NULL
UNION ALL SELECT 'cities', CAST(count(DISTINCT city) AS DOUBLE) FROM customer_profiles
"""


def customer_kpi_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_kpi_table(profiles(spark, base_dir))


def customers_without_churn_record(profiles_df: DataFrame, churn: DataFrame) -> DataFrame:
    """Profile customers absent from the churn data (an anti join)."""
    return (profiles_df.join(churn.select("customer_id"), "customer_id", "left_anti")
            .select("customer_id", "city", "purchases", "total_value"))


CUSTOMERS_WITHOUT_CHURN_RECORD_SQL = """
SELECT customer_id, city, purchases, total_value FROM customer_profiles p
WHERE NOT EXISTS (SELECT 1 FROM churn_records c WHERE c.customer_id = p.customer_id)
"""


def customers_without_churn_record_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers_without_churn_record(profiles(spark, base_dir),
                                          read_table(spark, base_dir, "churn_records"))


def _measures_long(df: DataFrame, measures: list[str]) -> DataFrame:
    return df.select("city", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in measures])).alias("_mv")).select("city", "_mv.measure", "_mv.value")


def city_value_quartiles(df: DataFrame) -> DataFrame:
    """Exact quartiles, count and mean of ``total_value`` and ``purchases``
    for each non-null city."""
    long = _measures_long(df.where(F.col("city").isNotNull()), ["total_value", "purchases"])
    stats = long.groupBy("city", "measure").agg(
        F.count("value").alias("customers"), F.avg("value").alias("mean"))
    q = exact_quantiles(long, ["city", "measure"], "value", [0.25, 0.5, 0.75]).drop("n")
    return (stats.join(q, ["city", "measure"], "left")
            .select("city", "measure", F.col("customers").cast("bigint"), "mean",
                    F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75")))


CITY_VALUE_QUARTILES_SQL = " UNION ALL ".join(f"""
SELECT city, '{m}' AS measure, count({m}) AS customers, avg({m}) AS mean,
       quantile_cont({m}, 0.25) AS q25, quantile_cont({m}, 0.5) AS q50, quantile_cont({m}, 0.75) AS q75
FROM customer_profiles WHERE city IS NOT NULL GROUP BY city""" for m in ["total_value", "purchases"])


def city_value_quartiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_value_quartiles(profiles(spark, base_dir))


_STATISTICS = [("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"),
               ("25%", "q25"), ("50%", "q50"), ("75%", "q75"), ("max", "max")]


def customer_profile_report(df: DataFrame) -> DataFrame:
    """Long table ``(section, field, key, statistic, value)``: exact numeric
    profile, mean purchases per city and purchases per customer."""
    prof = describe_numeric(df, PROFILE_FIELDS)
    profile = prof.select(
        F.lit("profile").alias("section"), "field", F.lit(None).cast("string").alias("key"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(c).cast("double").alias("value"))
                            for s, c in _STATISTICS])).alias("_s")
    ).select("section", "field", "key", "_s.statistic", "_s.value")
    by_city = (df.where(F.col("city").isNotNull()).groupBy("city")
               .agg(F.avg("purchases").alias("value"))
               .select(F.lit("mean_purchases_by_city").alias("section"),
                       F.lit(None).cast("string").alias("field"), F.col("city").alias("key"),
                       F.lit("mean").alias("statistic"), "value"))
    per_customer = df.select(F.lit("purchases_by_customer").alias("section"),
                             F.lit(None).cast("string").alias("field"),
                             F.col("customer_id").cast("string").alias("key"),
                             F.lit("purchases").alias("statistic"),
                             F.col("purchases").cast("double").alias("value"))
    return profile.unionByName(by_city).unionByName(per_customer)


def _profile_sql(c: str) -> str:
    stats = [("count", f"CAST(count({c}) AS DOUBLE)"), ("mean", f"avg({c})"),
             ("std", f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END"),
             ("min", f"CAST(min({c}) AS DOUBLE)"), ("25%", f"quantile_cont({c}, 0.25)"),
             ("50%", f"quantile_cont({c}, 0.5)"), ("75%", f"quantile_cont({c}, 0.75)"),
             ("max", f"CAST(max({c}) AS DOUBLE)")]
    return " UNION ALL ".join(
        f"SELECT 'profile' AS section, '{c}' AS field, NULL AS key, '{s}' AS statistic, {e} AS value "
        f"FROM customer_profiles" for s, e in stats)


CUSTOMER_PROFILE_REPORT_SQL = " UNION ALL ".join(_profile_sql(c) for c in PROFILE_FIELDS) + """
UNION ALL SELECT 'mean_purchases_by_city', NULL, city, 'mean', avg(purchases)
          FROM customer_profiles WHERE city IS NOT NULL GROUP BY city
UNION ALL SELECT 'purchases_by_customer', NULL, CAST(customer_id AS VARCHAR), 'purchases',
          CAST(purchases AS DOUBLE) FROM customer_profiles
"""


def customer_profile_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_profile_report(profiles(spark, base_dir))


def customer_overview(profiles: DataFrame, usage: DataFrame, churn: DataFrame, readings: DataFrame,
                      messages: DataFrame) -> DataFrame:
    """All that is known about each customer in any of the five tables.

    Their columns are stacked and summed once by ``customer_id``, partly before
    the shuffle, so a customer with very many readings is no hot spot."""
    known = ["city", "purchases", "total_value", "declared_kwh", "churn"]  # one row at most holds each of them
    declared = F.when(~F.isnan("monthly_kwh"), F.col("monthly_kwh")).alias("declared_kwh")
    parts = [profiles.select("customer_id", "city", "purchases", "total_value"),
             usage.select("customer_id", declared), churn.select("customer_id", "churn"),
             readings_dedup(readings).select("customer_id", F.lit(1).alias("readings"), "kwh", F.col("read_at").alias("last_read_at")),
             messages.select("customer_id", F.lit(1).alias("messages"), F.col("received_at").alias("last_message_at"))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)

    def total(name: str) -> F.Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)

    return rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        *(F.max(name).alias(name) for name in known), total("readings"), total("kwh"),
        F.max("last_read_at").alias("last_read_at"), total("messages"), F.max("last_message_at").alias("last_message_at"))


CUSTOMER_OVERVIEW_SQL = """
WITH r AS (SELECT customer_id, count(*) AS readings, sum(kwh) AS kwh, max(read_at) AS last_read_at
           FROM (SELECT DISTINCT * FROM meter_readings) GROUP BY 1),
m AS (SELECT customer_id, count(*) AS messages, max(received_at) AS last_message_at FROM support_messages GROUP BY 1),
ids AS (SELECT customer_id FROM customer_profiles UNION SELECT customer_id FROM customer_usage
        UNION SELECT customer_id FROM churn_records UNION SELECT customer_id FROM r UNION SELECT customer_id FROM m)
SELECT customer_id, p.city, p.purchases, p.total_value,
       CASE WHEN NOT isnan(u.monthly_kwh) THEN u.monthly_kwh END AS declared_kwh, c.churn,
       coalesce(r.readings, 0) AS readings, CAST(coalesce(r.kwh, 0) AS BIGINT) AS kwh, r.last_read_at,
       coalesce(m.messages, 0) AS messages, m.last_message_at
FROM ids LEFT JOIN customer_profiles p USING (customer_id) LEFT JOIN customer_usage u USING (customer_id)
LEFT JOIN churn_records c USING (customer_id) LEFT JOIN r USING (customer_id) LEFT JOIN m USING (customer_id)
WHERE customer_id IS NOT NULL
"""


def customer_overview_job(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """Writes the overview as Parquet into ``location`` (replacing it; a new folder
    by default) and returns it as read back."""
    tables = (read_table(spark, base_dir, name) for name in (
        "customer_profiles", "customer_usage", "churn_records", "meter_readings", "support_messages"))
    location = location or fresh_path(spark, "customer_overview")
    customer_overview(*tables).write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)
