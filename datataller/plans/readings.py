"""Energy meter readings: deduplication, consumption reports, data quality,
sketches for very large tables and an incremental, restartable load.

The readings table is the largest input.  One commercial customer holds
about a tenth of its rows, so every grouping here relies on partial
aggregation before the shuffle (a hot key sends one partial row per task),
and deduplication shuffles on ``reading_id``, which is not skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from datataller.functions.text import MONTH_NAMES, is_exact_month_label, month_ordinal, name_key
from datataller.operators.aggregates import approx_describe_numeric, describe_numeric
from datataller.session import fresh_path
from datataller.sources.tables import SCHEMAS, read_table
from datataller.sources.versions import read_if_present

READING_COLUMNS = [f.name for f in SCHEMAS["meter_readings"].fields]
PROFILE_FIELDS = ["reading_id", "customer_id", "kwh"]


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "meter_readings")


def readings_dedup(df: DataFrame) -> DataFrame:
    """One row per ``reading_id``; rows sharing an id are copies, so any
    copy is the reading.  Idempotent."""
    return df.dropDuplicates(["reading_id"]).select(*READING_COLUMNS)


READINGS_DEDUP_SQL = "SELECT DISTINCT * FROM meter_readings"


def readings_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings_dedup(readings(spark, base_dir))


def monthly_customer_consumption(df: DataFrame) -> DataFrame:
    """Per customer and calendar month of ``read_at``: distinct readings and
    the sum of their non-null kWh (0 if none)."""
    return (readings_dedup(df)
            .groupBy("customer_id", F.trunc(F.to_date("read_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.coalesce(F.sum("kwh"), F.lit(0)).cast("bigint").alias("kwh")))


MONTHLY_CUSTOMER_CONSUMPTION_SQL = """
SELECT customer_id, CAST(date_trunc('month', read_at) AS DATE) AS month,
       count(*) AS readings, CAST(coalesce(sum(kwh), 0) AS BIGINT) AS kwh
FROM (SELECT DISTINCT * FROM meter_readings) d
GROUP BY 1, 2
"""


def monthly_customer_consumption_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_customer_consumption(readings(spark, base_dir))


def town_month_consumption(df: DataFrame) -> DataFrame:
    """Mean kWh by (town, month), by town, by month and overall in one
    cube.  A NULL town or month only counts in levels that leave it out."""
    g = (df.cube("town", "month")
         .agg(F.count("kwh").alias("readings"), F.avg("kwh").alias("mean_kwh"),
              F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "town_month").when(F.col("_gid") == 1, "town")
             .when(F.col("_gid") == 2, "month").otherwise("all"))
    keep = (((F.col("_gid") == 0) & F.col("town").isNotNull() & F.col("month").isNotNull())
            | ((F.col("_gid") == 1) & F.col("town").isNotNull())
            | ((F.col("_gid") == 2) & F.col("month").isNotNull())
            | (F.col("_gid") == 3))
    return g.where(keep).select(level.alias("level"), "town", "month",
                                F.col("readings").cast("bigint"), "mean_kwh")


TOWN_MONTH_CONSUMPTION_SQL = """
SELECT 'town_month' AS level, town, month, count(kwh) AS readings, avg(kwh) AS mean_kwh
FROM meter_readings WHERE town IS NOT NULL AND month IS NOT NULL GROUP BY town, month
UNION ALL
SELECT 'town', town, NULL, count(kwh), avg(kwh) FROM meter_readings WHERE town IS NOT NULL GROUP BY town
UNION ALL
SELECT 'month', NULL, month, count(kwh), avg(kwh) FROM meter_readings WHERE month IS NOT NULL GROUP BY month
UNION ALL
SELECT 'all', NULL, NULL, count(kwh), avg(kwh) FROM meter_readings
"""


def town_month_consumption_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return town_month_consumption(readings(spark, base_dir))


def reading_quality_report(df: DataFrame) -> DataFrame:
    """Per stored town value (NULL is its own row): rows, repeated
    deliveries, missing kWh, arrivals more than 24 hours after the reading,
    month labels that are not exact month names, and labels naming another
    month than ``read_at``."""
    label_month = month_ordinal("month")
    return (df.groupBy("town").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("reading_id")).alias("repeated"),
        F.count_if(F.col("kwh").isNull()).alias("null_kwh"),
        F.count_if(F.col("received_at") > F.col("read_at") + F.expr("INTERVAL 24 HOURS")).alias("late"),
        F.count_if(~is_exact_month_label("month")).alias("bad_month"),
        F.count_if(label_month.isNotNull() & (label_month != F.month("read_at"))).alias("month_mismatch"))
        .select("town", *[F.col(c).cast("bigint") for c in
                          ["rows", "repeated", "null_kwh", "late", "bad_month", "month_mismatch"]]))


_MONTH_LIST_SQL = ", ".join(f"'{m}'" for m in MONTH_NAMES)
_MONTH_LOWER_SQL = ", ".join(f"'{m.lower()}'" for m in MONTH_NAMES)
READING_QUALITY_REPORT_SQL = f"""
SELECT town, count(*) AS rows, count(*) - count(DISTINCT reading_id) AS repeated,
       count(*) FILTER (WHERE kwh IS NULL) AS null_kwh,
       count(*) FILTER (WHERE received_at > read_at + INTERVAL 24 HOUR) AS late,
       count(*) FILTER (WHERE month IS NULL OR month NOT IN ({_MONTH_LIST_SQL})) AS bad_month,
       count(*) FILTER (WHERE list_position([{_MONTH_LOWER_SQL}],
                               lower(regexp_replace(month, '^\\s+|\\s+$', '', 'g'))) IS NOT NULL
                        AND list_position([{_MONTH_LOWER_SQL}],
                               lower(regexp_replace(month, '^\\s+|\\s+$', '', 'g'))) <> month(read_at))
         AS month_mismatch
FROM meter_readings GROUP BY town
"""


def reading_quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_quality_report(readings(spark, base_dir))


def approx_kwh_quantiles_by_town(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per non-null town with kWh values: exact count, and median and 90th
    percentile from a mergeable quantile sketch (rank error about
    ``count / accuracy``; every reported value occurs in the data)."""
    q = F.percentile_approx("kwh", [0.5, 0.9], accuracy)
    return (df.where(F.col("town").isNotNull() & F.col("kwh").isNotNull())
            .groupBy("town").agg(F.count("kwh").alias("readings"), q.alias("_q"))
            .select("town", F.col("readings").cast("bigint"),
                    F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def approx_kwh_quantiles_by_town_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_kwh_quantiles_by_town(readings(spark, base_dir))


def approx_distinct_customers_by_town(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per town and reading
    month (relative standard deviation ``rsd``)."""
    return (df.where(F.col("town").isNotNull())
            .groupBy("town", F.trunc(F.to_date("read_at"), "month").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")))


def approx_distinct_customers_by_town_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_customers_by_town(readings(spark, base_dir))


def numeric_profile(df: DataFrame) -> DataFrame:
    """Exact statistics of ``reading_id``, ``customer_id`` and ``kwh`` over
    every stored row."""
    return describe_numeric(df, PROFILE_FIELDS).orderBy("_order").drop("_order")


NUMERIC_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS field, count({c}) AS count, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std,
       CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max
FROM meter_readings""" for c in PROFILE_FIELDS)


def numeric_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric_profile(readings(spark, base_dir))


def approx_numeric_profile(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`numeric_profile`, quartiles from the quantile sketch."""
    return approx_describe_numeric(df, PROFILE_FIELDS, accuracy).orderBy("_order").drop("_order")


def approx_numeric_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_numeric_profile(readings(spark, base_dir))


def energy_summary_report(df: DataFrame) -> DataFrame:
    """Mean kWh per reading overall and per stored town, repeated deliveries
    counted each time; one pass with a rollup."""
    g = df.rollup("town").agg(F.count("kwh").alias("readings"), F.avg("kwh").alias("mean_kwh"),
                              F.grouping("town").alias("_all"))
    return (g.where((F.col("_all") == 1) | F.col("town").isNotNull())
            .select(F.when(F.col("_all") == 1, "overall").otherwise("town").alias("section"),
                    F.when(F.col("_all") == 0, F.col("town")).alias("town"),
                    F.col("readings").cast("bigint"), "mean_kwh"))


ENERGY_SUMMARY_REPORT_SQL = """
SELECT 'overall' AS section, NULL AS town, count(kwh) AS readings, avg(kwh) AS mean_kwh FROM meter_readings
UNION ALL
SELECT 'town', town, count(kwh), avg(kwh) FROM meter_readings WHERE town IS NOT NULL GROUP BY town
"""


def energy_summary_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return energy_summary_report(readings(spark, base_dir))


def energy_breakdown_report(df: DataFrame) -> DataFrame:
    """Chart series of mean kWh by town and by month label (years pool),
    with the label's calendar number for ordering; one pass with grouping
    sets."""
    g = df.groupingSets([["town"], ["month"]], "town", "month").agg(
        F.avg("kwh").alias("mean_kwh"), F.grouping("town").alias("_by_month"))
    by_month = F.col("_by_month") == 1
    return (g.where(F.when(by_month, F.col("month").isNotNull()).otherwise(F.col("town").isNotNull()))
            .select(F.when(by_month, "month").otherwise("town").alias("section"),
                    F.when(by_month, F.col("month")).otherwise(F.col("town")).alias("key"),
                    F.when(by_month, month_ordinal("month")).alias("month_order"),
                    "mean_kwh")
            .orderBy("section", "month_order", "key"))


ENERGY_BREAKDOWN_REPORT_SQL = f"""
SELECT 'town' AS section, town AS key, CAST(NULL AS INTEGER) AS month_order, avg(kwh) AS mean_kwh
FROM meter_readings WHERE town IS NOT NULL GROUP BY town
UNION ALL
SELECT 'month', month,
       CAST(list_position([{_MONTH_LOWER_SQL}], lower(regexp_replace(month, '^\\s+|\\s+$', '', 'g'))) AS INTEGER),
       avg(kwh)
FROM meter_readings WHERE month IS NOT NULL GROUP BY month
"""


def energy_breakdown_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return energy_breakdown_report(readings(spark, base_dir))


def customer_consumption_check(usage: DataFrame, meter: DataFrame) -> DataFrame:
    """Declared monthly kWh of each customer against the mean monthly total
    of their distinct readings.  Readings are reduced to one row per
    customer before the join, so the hot customer does not skew it."""
    monthly = monthly_customer_consumption(meter)
    measured = monthly.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("months"), F.avg("kwh").alias("measured_kwh"))
    declared = F.when(~F.isnan("monthly_kwh"), F.col("monthly_kwh"))
    return (usage.select("customer_id", declared.alias("declared_kwh"))
            .join(measured, "customer_id", "left")
            .select("customer_id", "declared_kwh",
                    F.coalesce(F.col("months"), F.lit(0)).cast("bigint").alias("months"),
                    "measured_kwh",
                    F.when(F.col("declared_kwh") != 0,
                           F.col("measured_kwh") / F.col("declared_kwh")).alias("ratio")))


CUSTOMER_CONSUMPTION_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM meter_readings),
m AS (SELECT customer_id, date_trunc('month', read_at) AS mon, coalesce(sum(kwh), 0) AS kwh
      FROM d GROUP BY 1, 2),
c AS (SELECT customer_id, count(*) AS months, avg(kwh) AS measured_kwh FROM m GROUP BY 1)
SELECT u.customer_id,
       CASE WHEN isnan(u.monthly_kwh) THEN NULL ELSE u.monthly_kwh END AS declared_kwh,
       coalesce(c.months, 0) AS months, c.measured_kwh,
       CASE WHEN isnan(u.monthly_kwh) OR u.monthly_kwh = 0 THEN NULL
            ELSE c.measured_kwh / u.monthly_kwh END AS ratio
FROM customer_usage u LEFT JOIN c USING (customer_id)
"""


def customer_consumption_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_consumption_check(read_table(spark, base_dir, "customer_usage"),
                                      readings(spark, base_dir))


# ---------------------------------------------------------------- incremental load

LOADED_SCHEMA = T.StructType(SCHEMAS["meter_readings"].fields + [T.StructField("read_month", T.DateType())])
_PROGRESS_SCHEMA = "batch string, rows long, digest decimal(38,0)"


def load_readings_batch(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Append the batch's readings that the target does not hold yet, into
    the partition of their reading month.  Only the partitions of months
    present in the batch are read to find what is already loaded."""
    batch = (readings_dedup(batch)
             .withColumn("read_month", F.trunc(F.to_date("read_at"), "month")))
    months = [r.read_month for r in batch.select("read_month").distinct().collect()]
    if not months:
        return
    loaded = read_if_present(spark, target, LOADED_SCHEMA)
    if loaded is None:
        new = batch
    else:
        held = loaded.where(F.col("read_month").isin(months)).select("read_month", "reading_id")
        new = batch.join(held, ["read_month", "reading_id"], "left_anti")
    (new.select(*READING_COLUMNS, "read_month")
     .write.mode("append").partitionBy("read_month").parquet(target))


def incremental_readings_load(spark: SparkSession, source: DataFrame, batch_key, target: str,
                              progress: str) -> DataFrame:
    """Load ``source`` batch by batch (``batch_key``: a column expression such
    as the arrival day), oldest first, and return the loaded table.

    ``progress`` records how many readings each finished batch had and a digest of
    their ids.  A later run skips a batch only while both are unchanged, so
    readings that arrive later in a loaded period are found.  A batch interrupted
    after its data was written adds nothing twice, as only readings that the target
    lacks are appended.
    """
    keyed = source.withColumn("_batch", batch_key.cast("string"))
    seen = keyed.groupBy("_batch").agg(
        F.count("*").alias("rows"), F.sum(F.xxhash64("reading_id").cast("decimal(38,0)")).alias("digest"),
        F.min("received_at").alias("first"), F.max("received_at").alias("last")).collect()
    recorded = read_if_present(spark, progress, _PROGRESS_SCHEMA)
    done = {tuple(r) for r in recorded.collect()} if recorded is not None else set()
    for r in sorted((r for r in seen if (r["_batch"], r["rows"], r["digest"]) not in done), key=lambda r: r["first"]):
        # The range of arrival times reaches the scan; the key itself does not.
        batch = keyed.where(F.col("received_at").between(F.lit(r["first"]).cast("timestamp_ntz"),
                                                         F.lit(r["last"]).cast("timestamp_ntz"))
                            & (F.col("_batch") == r["_batch"])).drop("_batch")
        load_readings_batch(spark, batch, target)
        (spark.createDataFrame([(r["_batch"], r["rows"], r["digest"])], _PROGRESS_SCHEMA).coalesce(1)
         .write.mode("append").parquet(progress))
    return spark.read.schema(LOADED_SCHEMA).parquet(target)


METER_READINGS_LOAD_SQL = """
SELECT *, CAST(date_trunc('month', read_at) AS DATE) AS read_month FROM (SELECT DISTINCT * FROM meter_readings)
"""

DAILY_CONSUMPTION_SQL = """
SELECT town, CAST(read_at AS DATE) AS day, count(*) AS readings, CAST(coalesce(sum(kwh), 0) AS BIGINT) AS kwh
FROM (SELECT DISTINCT * FROM meter_readings) WHERE town IS NOT NULL GROUP BY 1, 2
"""


def meter_readings_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the readings table in arrival-quarter batches into a fresh
    target partitioned by reading month."""
    root = fresh_path(spark, "meter_readings_load")
    batch_key = F.date_trunc("quarter", F.col("received_at"))
    return incremental_readings_load(spark, readings(spark, base_dir), batch_key,
                                     f"{root}/readings", f"{root}/progress")


# ------------------------------------------------------------ lateness and names

# Lower edges, in hours after ``read_at``, of the arrival-lag buckets used to
# size lateness allowances of the streaming jobs; arrivals before the reading
# time form their own bucket.
LAG_EDGES_HOURS = [0, 1, 6, 24, 72]


def _lag_label(i: int) -> str:
    lo = LAG_EDGES_HOURS[i]
    return f"{lo}h+" if i + 1 == len(LAG_EDGES_HOURS) else f"{lo}-{LAG_EDGES_HOURS[i + 1]}h"


def late_reading_lag_histogram(df: DataFrame) -> DataFrame:
    """Per stored town value (NULL is its own group) and arrival-lag bucket:
    distinct readings whose ``received_at`` falls in the bucket, with the
    bucket's lower edge in hours (NULL for arrivals before the reading).
    Arrivals are compared with ``read_at`` plus each edge as an interval, so
    the lag is never rounded."""
    bucket = F.lit(-1)
    for i, edge in enumerate(LAG_EDGES_HOURS):
        reached = F.col("received_at") >= F.col("read_at") + F.expr(f"INTERVAL {edge} HOURS")
        bucket = F.when(reached, F.lit(i)).otherwise(bucket)
    labels = F.array(*[F.lit(_lag_label(i)) for i in range(len(LAG_EDGES_HOURS))])
    edges = F.array(*[F.lit(e) for e in LAG_EDGES_HOURS])
    counted = (readings_dedup(df).groupBy("town", bucket.alias("_b"))
               .agg(F.count(F.lit(1)).alias("readings")))
    first = F.col("_b") >= 0
    index = F.greatest(F.col("_b"), F.lit(0)) + 1
    return counted.select(
        "town",
        F.when(first, F.element_at(labels, index)).otherwise(F.lit("before reading")).alias("lag_bucket"),
        F.when(first, F.element_at(edges, index)).alias("from_hours"),
        F.col("readings").cast("bigint").alias("readings"))


LATE_READING_LAG_HISTOGRAM_SQL = "SELECT town, lag_bucket, from_hours, count(*) AS readings FROM (" \
    "SELECT town, CASE WHEN received_at < read_at THEN 'before reading' " + " ".join(
        f"WHEN received_at >= read_at + INTERVAL {LAG_EDGES_HOURS[i]} HOUR THEN '{_lag_label(i)}'"
        for i in reversed(range(len(LAG_EDGES_HOURS)))) + " END AS lag_bucket, " \
    "CASE WHEN received_at < read_at THEN NULL " + " ".join(
        f"WHEN received_at >= read_at + INTERVAL {LAG_EDGES_HOURS[i]} HOUR THEN {LAG_EDGES_HOURS[i]}"
        for i in reversed(range(len(LAG_EDGES_HOURS)))) + " END AS from_hours " \
    "FROM (SELECT DISTINCT * FROM meter_readings)) GROUP BY 1, 2, 3"


def late_reading_lag_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_reading_lag_histogram(readings(spark, base_dir))


def town_name_variants(df: DataFrame, col: str = "town") -> DataFrame:
    """Per normalised name: the distinct raw spellings it absorbs (sorted),
    how many there are and the rows they cover.  Rows are first counted per
    raw value, so a town holding many rows sends one partial row per task."""
    per_raw = df.groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
    return (per_raw.groupBy(name_key(col).alias("town_key"))
            .agg(F.array_sort(F.collect_list(col)).alias("variants"),
                 F.count(col).alias("variant_count"),
                 F.sum("_rows").alias("rows"))
            .select("town_key", "variants", F.col("variant_count").cast("bigint").alias("variant_count"),
                    F.col("rows").cast("bigint").alias("rows")))


TOWN_NAME_VARIANTS_SQL = r"""
SELECT town_key, coalesce(list_sort(list(town) FILTER (WHERE town IS NOT NULL)), []::VARCHAR[]) AS variants,
       count(town) AS variant_count, sum(n) AS rows
FROM (SELECT town, lower(regexp_replace(regexp_replace(town, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS town_key,
             count(*) AS n
      FROM meter_readings GROUP BY 1, 2)
GROUP BY 1
"""


def town_name_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return town_name_variants(readings(spark, base_dir))


# ---------------------------------------------------------------- spikes

def meter_spikes(df: DataFrame, factor: float = 10) -> DataFrame:
    """Readings above ``factor`` times their customer's median consumption, to
    be checked before they distort reports.  The exact median comes from counts of
    distinct values, which are merged before and after the shuffle, so a customer
    with very many readings is no hot spot."""
    kept = readings_dedup(df)
    usual = kept.groupBy("customer_id").agg(F.median("kwh").alias("usual_kwh")).where("usual_kwh > 0")
    return (kept.join(usual, "customer_id").where(F.col("kwh") > factor * F.col("usual_kwh"))
            .select("reading_id", "customer_id", "town", "read_at", "kwh", "usual_kwh",
                    (F.col("kwh") / F.col("usual_kwh")).alias("ratio")))


METER_SPIKES_SQL = """
WITH r AS (SELECT DISTINCT * FROM meter_readings),
u AS (SELECT customer_id, median(kwh) AS usual_kwh FROM r GROUP BY 1)
SELECT reading_id, customer_id, town, read_at, kwh, usual_kwh, kwh / usual_kwh AS ratio
FROM r JOIN u USING (customer_id) WHERE usual_kwh > 0 AND kwh > 10 * usual_kwh
"""


def meter_spikes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return meter_spikes(readings(spark, base_dir))
