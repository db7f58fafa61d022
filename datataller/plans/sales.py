"""Retail sales: current versions, KPIs, series, rankings, validation,
warehouse tables and an idempotent fact merge.

Raw rows repeat (exact re-deliveries) and sales are corrected by later rows
with the same ``sale_id``.  Reports that count every delivery read the rows
as stored; reports on the current state first keep the latest version of
each sale.  City and customer names are compared as exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from datataller.operators.aggregates import group_sum
from datataller.operators.ranking import head_rows, latest_by_key, top_k_per_group
from datataller.session import fresh_path
from datataller.sources import versions
from datataller.sources.publishing import Builder, publish, published
from datataller.sources.tables import SCHEMAS, read_table

SALE_COLUMNS = [f.name for f in SCHEMAS["retail_sales"].fields]


def sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "retail_sales")


def _amount_sum() -> F.Column:
    return F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint")


def city_sales_and_customers(df: DataFrame) -> DataFrame:
    """Per non-null city: total amount, rows and distinct customer names."""
    return (df.where(F.col("city").isNotNull()).groupBy("city")
            .agg(_amount_sum().alias("total_amount"), F.count(F.lit(1)).alias("sale_rows"),
                 F.count_distinct("customer_name").alias("customers")))


CITY_SALES_AND_CUSTOMERS_SQL = """
SELECT city, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount, count(*) AS sale_rows,
       count(DISTINCT customer_name) AS customers
FROM retail_sales WHERE city IS NOT NULL GROUP BY city
"""


def city_sales_and_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_sales_and_customers(sales(spark, base_dir))


def sales_latest_versions(df: DataFrame) -> DataFrame:
    """One row per sale: the version with the greatest ``loaded_at``."""
    return latest_by_key(df, ["sale_id"], ["loaded_at"])


SALES_LATEST_VERSIONS_SQL = """
SELECT DISTINCT s.* FROM retail_sales s
JOIN (SELECT sale_id, max(loaded_at) AS loaded_at FROM retail_sales GROUP BY sale_id) m
USING (sale_id, loaded_at)
"""


def sales_latest_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_latest_versions(sales(spark, base_dir))


def missing_columns_reason(columns: list[str]) -> F.Column:
    """Comma-separated names of the NULL columns, in column order; empty
    when the row is complete."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def validate_sales(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: complete rows, and incomplete rows with
    ``reason`` listing their NULL columns."""
    reason = missing_columns_reason(SALE_COLUMNS)
    tagged = df.withColumn("reason", reason)
    return (tagged.where(F.col("reason") == "").drop("reason"),
            tagged.where(F.col("reason") != ""))


def sales_validation(df: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write complete rows to ``clean_path`` and incomplete rows with their
    reasons to ``quarantine_path`` (both replaced); return the quarantine."""
    clean, quarantine = validate_sales(df)
    clean.write.mode("overwrite").parquet(clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return df.sparkSession.read.parquet(quarantine_path)


SALES_VALIDATION_SQL = """
SELECT *, concat_ws(',', CASE WHEN sale_id IS NULL THEN 'sale_id' END,
  CASE WHEN customer_name IS NULL THEN 'customer_name' END, CASE WHEN city IS NULL THEN 'city' END,
  CASE WHEN product IS NULL THEN 'product' END, CASE WHEN sale_date IS NULL THEN 'sale_date' END,
  CASE WHEN amount IS NULL THEN 'amount' END, CASE WHEN loaded_at IS NULL THEN 'loaded_at' END) AS reason
FROM retail_sales
WHERE sale_id IS NULL OR customer_name IS NULL OR city IS NULL OR product IS NULL
   OR sale_date IS NULL OR amount IS NULL OR loaded_at IS NULL
"""


def sales_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_path(spark, "sales_validation")
    return sales_validation(sales(spark, base_dir), f"{root}/clean", f"{root}/quarantine")


def monthly_city_sales(df: DataFrame) -> DataFrame:
    """Monthly sales per city on current versions with each city's running
    total.  The window runs per city over months only."""
    monthly = (sales_latest_versions(df).where(F.col("city").isNotNull())
               .groupBy("city", F.trunc("sale_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("sales"), _amount_sum().alias("amount")))
    running = Window.partitionBy("city").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_amount", F.sum("amount").over(running).cast("bigint"))


MONTHLY_CITY_SALES_SQL = f"""
WITH cur AS ({SALES_LATEST_VERSIONS_SQL}),
m AS (SELECT city, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS sales,
             CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
      FROM cur WHERE city IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(sum(amount) OVER (PARTITION BY city ORDER BY month) AS BIGINT) AS running_amount FROM m
"""


def monthly_city_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_city_sales(sales(spark, base_dir))


def sales_moving_average(df: DataFrame) -> DataFrame:
    """Daily amount per city for every day from its first to its last sale,
    gap days as 0, with trailing seven-day sum and mean."""
    daily = (df.where(F.col("city").isNotNull()).groupBy("city", "sale_date")
             .agg(_amount_sum().alias("amount")))
    days = (daily.groupBy("city").agg(F.min("sale_date").alias("_first"), F.max("sale_date").alias("_last"))
            .select("city", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias("sale_date")))
    filled = (days.join(daily, ["city", "sale_date"], "left")
              .withColumn("amount", F.coalesce(F.col("amount"), F.lit(0)).cast("bigint")))
    week = Window.partitionBy("city").orderBy("sale_date").rowsBetween(-6, 0)
    return (filled.withColumn("sum_7d", F.sum("amount").over(week).cast("bigint"))
            .withColumn("mean_7d", F.col("sum_7d") / 7.0))


SALES_MOVING_AVERAGE_SQL = """
WITH d AS (SELECT city, sale_date, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
           FROM retail_sales WHERE city IS NOT NULL GROUP BY 1, 2),
s AS (SELECT city, min(sale_date) AS f, max(sale_date) AS l FROM d GROUP BY 1),
g AS (SELECT city, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM s),
x AS (SELECT g.city, g.sale_date, coalesce(d.amount, 0) AS amount FROM g LEFT JOIN d USING (city, sale_date))
SELECT city, sale_date, amount,
       CAST(sum(amount) OVER w AS BIGINT) AS sum_7d, sum(amount) OVER w / 7.0 AS mean_7d
FROM x WINDOW w AS (PARTITION BY city ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def sales_moving_average_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_moving_average(sales(spark, base_dir))


def top_products_by_city(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the largest amount in each city."""
    per = (df.where(F.col("city").isNotNull() & F.col("product").isNotNull())
           .groupBy("city", "product").agg(_amount_sum().alias("amount")))
    return top_k_per_group(per, ["city"], [F.desc("amount"), F.asc("product")], k) \
        .select("city", "rank", "product", "amount")


TOP_PRODUCTS_BY_CITY_SQL = """
SELECT city, CAST(rank AS INTEGER) AS rank, product, amount FROM (
  SELECT city, product, amount, row_number() OVER (PARTITION BY city ORDER BY amount DESC, product) AS rank
  FROM (SELECT city, product, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount FROM retail_sales
        WHERE city IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 3
"""


def top_products_by_city_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_products_by_city(sales(spark, base_dir))


def top_customers(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the largest amount on current versions."""
    per = (sales_latest_versions(df).where(F.col("customer_name").isNotNull())
           .groupBy("customer_name").agg(_amount_sum().alias("amount"), F.count(F.lit(1)).alias("sales")))
    return head_rows(per, [F.desc("amount"), F.asc("customer_name")], k, number_col="rank") \
        .select("rank", "customer_name", "amount", "sales")


TOP_CUSTOMERS_SQL = f"""
WITH cur AS ({SALES_LATEST_VERSIONS_SQL})
SELECT CAST(row_number() OVER (ORDER BY amount DESC, customer_name) AS INTEGER) AS rank, customer_name, amount, sales
FROM (SELECT customer_name, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount, count(*) AS sales
      FROM cur WHERE customer_name IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 20
"""


def top_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_customers(sales(spark, base_dir))


def distinct_customers_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer names per city and over
    all rows (city NULL), in one rollup."""
    g = df.rollup("city").agg(F.approx_count_distinct("customer_name", rsd).alias("_n"),
                              F.grouping("city").alias("_all"))
    return (g.where((F.col("_all") == 1) | F.col("city").isNotNull())
            .select(F.when(F.col("_all") == 0, F.col("city")).alias("city"),
                    F.col("_n").cast("double").alias("approx_customers")))


def distinct_customers_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_customers_approx(sales(spark, base_dir))


def sales_preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``loaded_at`` descending, then ``sale_id``."""
    return head_rows(df, [F.desc("loaded_at"), F.asc("sale_id")], n, number_col="row_number") \
        .select("row_number", *SALE_COLUMNS)


SALES_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY loaded_at DESC, sale_id) AS INTEGER) AS row_number, *
FROM retail_sales ORDER BY loaded_at DESC, sale_id LIMIT 5
"""


def sales_preview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_preview(sales(spark, base_dir))


def sales_kpi_report(df: DataFrame) -> DataFrame:
    """Long report ``(section, key, value)``: total sales, distinct active
    customers, sales per city and per day.  The raw rows are summed once by city
    and day, which yields three sections; a second scan of one column counts
    the customers."""
    daily = df.groupBy("city", "sale_date").agg(_amount_sum().alias("amount"))
    g = (daily.groupingSets([[], ["city"], ["sale_date"]], "city", "sale_date")
         .agg(_amount_sum().alias("value"), F.grouping_id().alias("_gid")))
    sections = g.where((F.col("_gid") != 1) | F.col("city").isNotNull()).select(
        F.when(F.col("_gid") == 3, "total_sales").when(F.col("_gid") == 1, "sales_by_city")
        .otherwise("sales_by_date").alias("section"),
        F.when(F.col("_gid") == 1, F.col("city"))
        .when(F.col("_gid") == 2, F.date_format("sale_date", "yyyy-MM-dd")).alias("key"),
        "value")
    active = df.agg(F.count_distinct("customer_name").alias("value")).select(
        F.lit("active_customers").alias("section"), F.lit(None).cast("string").alias("key"), "value")
    return sections.unionByName(active).select("section", "key", F.col("value").cast("bigint"))


SALES_KPI_REPORT_SQL = """
SELECT 'total_sales' AS section, NULL AS key, CAST(coalesce(sum(amount), 0) AS BIGINT) AS value FROM retail_sales
UNION ALL SELECT 'active_customers', NULL, count(DISTINCT customer_name) FROM retail_sales
UNION ALL SELECT 'sales_by_city', city, CAST(coalesce(sum(amount), 0) AS BIGINT) FROM retail_sales
          WHERE city IS NOT NULL GROUP BY city
UNION ALL SELECT 'sales_by_date', strftime(sale_date, '%Y-%m-%d'), CAST(coalesce(sum(amount), 0) AS BIGINT)
          FROM retail_sales GROUP BY sale_date
"""


def sales_kpi_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_kpi_report(sales(spark, base_dir))


SALES_STREAM_KPIS_SQL = f"""
WITH cur AS ({SALES_LATEST_VERSIONS_SQL})
SELECT city, count(*) AS sales, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount
FROM cur WHERE city IS NOT NULL GROUP BY city
"""


def warehouse_load(df: DataFrame, fact_table: str, summary_table: str,
                   location: str | None = None) -> DataFrame:
    """Replace ``fact_table`` (rows and schema) with every raw row, then
    replace ``summary_table`` with total amount per non-null city computed
    from the written facts; return the summary table.  With ``location``
    both tables are stored under that folder."""
    spark = df.sparkSession

    def save(frame: DataFrame, name: str) -> None:
        writer = frame.write.mode("overwrite").format("parquet")
        if location:
            writer = writer.option("path", f"{location.rstrip('/')}/{name}")
        writer.saveAsTable(name)

    save(df, fact_table)
    facts = spark.table(fact_table)
    save(group_sum(facts, ["city"], "amount", "total_amount")
         .withColumn("total_amount", F.col("total_amount").cast("bigint")), summary_table)
    return spark.table(summary_table)


WAREHOUSE_LOAD_SQL = """
SELECT city, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount
FROM retail_sales WHERE city IS NOT NULL GROUP BY city
"""


def warehouse_load_job(spark: SparkSession, base_dir: str, fact_table: str = "sales_fact",
                       summary_table: str = "sales_city_summary", location: str | None = None) -> DataFrame:
    """``location``: folder for both tables' files; a new one by default."""
    return warehouse_load(sales(spark, base_dir), fact_table, summary_table,
                          location or fresh_path(spark, "warehouse"))


def city_summary(facts: DataFrame) -> DataFrame:
    """Total amount per city that is known, 0 where none of its sales has one."""
    total = F.coalesce(F.sum("amount"), F.lit(0)).alias("total_amount")
    return facts.where("city is not null").groupBy("city").agg(total)


def warehouse_tables(df: DataFrame) -> dict[str, Builder]:
    """The warehouse's tables built from raw sales: ``sales``, the latest version of each,
    and ``summary`` per city from the written sales."""
    return {"sales": lambda written: sales_latest_versions(df),
            "summary": lambda written: city_summary(written["sales"])}


def warehouse_publish_job(spark: SparkSession, base_dir: str, root: str | None = None, name: str = "sales") -> DataFrame:
    """Publishes both tables together under ``root`` (a new folder by default) and returns
    the summary that readers find.  ``published`` gives them the tables."""
    root = root or fresh_path(spark, "published")
    publish(spark, root, warehouse_tables(sales(spark, base_dir)), name)
    return published(spark, root)[1]["summary"]


# ------------------------------------------------------------------ fact merge

def merge_sales_delivery(source: DataFrame, fact_log: str, delivery: str | None = None) -> None:
    """Merge one delivery of raw sales into the fact log, reduced to its latest
    version of each sale.  Deliveries may overlap, repeat and come in any order;
    the log's partitions tell which ones have been merged."""
    versions.write_delivery(sales_latest_versions(source).select(*SALE_COLUMNS), fact_log, delivery)


def current_facts(spark: SparkSession, fact_log: str) -> DataFrame:
    """The fact table: per sale the version with the latest ``loaded_at``
    over all merged deliveries."""
    log = versions.read_log(spark, fact_log, SCHEMAS["retail_sales"]).drop(versions.BATCH_COLUMN)
    return sales_latest_versions(log)


def sales_fact_upsert(source: DataFrame, fact_log: str, delivery: str | None = None) -> DataFrame:
    """Merge ``source`` as one delivery and return the resulting facts."""
    merge_sales_delivery(source, fact_log, delivery)
    return current_facts(source.sparkSession, fact_log)


def load_new_sales(source: DataFrame, root: str) -> list[str]:
    """Add ``source`` to the log ``<root>/log`` by quarter of loading and return the quarters
    that were new or had changed.  ``<root>/progress`` keeps what is done, so a load that
    stopped resumes, and running it again writes nothing."""
    return versions.write_changed_batches(source.select(*SALE_COLUMNS), f"{root}/log", f"{root}/progress",
                                          F.trunc("loaded_at", "quarter"))


def sales_fact_upsert_job(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """``location``: folder of the log and progress of earlier loads; a new one by default."""
    location = location or fresh_path(spark, "sales_facts")
    load_new_sales(sales(spark, base_dir), location)
    return current_facts(spark, f"{location}/log")


# ------------------------------------------------------------------ history

def merge_sales_history(source: DataFrame, history_log: str, delivery: str | None = None) -> None:
    """Add every version in one delivery to the history log.  Deliveries may
    overlap, repeat and come in any order."""
    versions.write_delivery(source.select(*SALE_COLUMNS).distinct(), history_log, delivery)


def sales_history(spark: SparkSession, history_log: str) -> DataFrame:
    """Every version of each sale with its number and the time it was valid until.

    Periods follow from the versions merged so far, so one that arrives late takes
    its place and closes the one before it.  The sales as known at time ``t`` are
    the rows with ``loaded_at <= t`` and ``valid_to`` null or after ``t``."""
    log = versions.read_log(spark, history_log, SCHEMAS["retail_sales"]).drop(versions.BATCH_COLUMN)
    in_order = Window.partitionBy("sale_id").orderBy("loaded_at")
    valid_to = F.lead("loaded_at").over(in_order)
    return log.dropDuplicates(["sale_id", "loaded_at"]).select(
        "sale_id", F.row_number().over(in_order).alias("version"), *SALE_COLUMNS[1:],
        valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


SALES_HISTORY_SQL = """
SELECT sale_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_name, city, product, sale_date, amount,
       loaded_at, lead(loaded_at) OVER w AS valid_to, lead(loaded_at) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM retail_sales) WINDOW w AS (PARTITION BY sale_id ORDER BY loaded_at)
"""


def sales_history_job(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    """``location``: as for :func:`sales_fact_upsert_job`, which may share it."""
    location = location or fresh_path(spark, "sales_history")
    load_new_sales(sales(spark, base_dir), location)
    return sales_history(spark, f"{location}/log")


# ------------------------------------------------------------------ retention

def customer_retention_by_cohort(df: DataFrame) -> DataFrame:
    """Share of customers who buy again, by month of first purchase and months
    since.  Sales are reduced to one row per customer and month first."""
    months = (sales_latest_versions(df).where(F.col("customer_name").isNotNull())
              .select("customer_name", F.trunc("sale_date", "month").alias("month")).distinct())
    first = months.groupBy("customer_name").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    active = months.join(first, "customer_name").groupBy("cohort", since).agg(F.count("*").alias("customers"))
    return active.join(sizes, "cohort").select("cohort", "months_since", "customers", "cohort_size",
                                               (F.col("customers") / F.col("cohort_size")).alias("retention"))


CUSTOMER_RETENTION_BY_COHORT_SQL = f"""
WITH m AS (SELECT DISTINCT customer_name, CAST(date_trunc('month', sale_date) AS DATE) AS month
           FROM ({SALES_LATEST_VERSIONS_SQL}) WHERE customer_name IS NOT NULL),
f AS (SELECT customer_name, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS customers,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM m JOIN f USING (customer_name) JOIN s USING (cohort) GROUP BY 1, 2
"""


def customer_retention_by_cohort_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_retention_by_cohort(sales(spark, base_dir))


def products_bought_together(df: DataFrame) -> DataFrame:
    """Pairs of products that the same customers buy, and how much more often
    than by chance.  Each customer counts once for a product, so a pair's rows are
    bounded by the catalogue, however often someone buys."""
    bought = (sales_latest_versions(df).where("customer_name is not null and product is not null")
              .select("customer_name", "product").distinct())
    buyers = bought.groupBy("product").agg(F.count("*").alias("customers"))
    total = bought.agg(F.count_distinct("customer_name").alias("n"))
    one, other = (bought.withColumnRenamed("product", name) for name in ("product_a", "product_b"))
    pairs = (one.join(other, "customer_name").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("customers")))
    for name in ("a", "b"):
        pairs = pairs.join(buyers.toDF(f"product_{name}", f"customers_{name}"), f"product_{name}")
    return pairs.crossJoin(total).select(  # one row
        "product_a", "product_b", "customers", "customers_a", "customers_b",
        (F.col("customers") * F.col("n") / (F.col("customers_a") * F.col("customers_b"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH p AS (SELECT DISTINCT customer_name, product FROM ({SALES_LATEST_VERSIONS_SQL})
           WHERE customer_name IS NOT NULL AND product IS NOT NULL),
c AS (SELECT product, count(*) AS k FROM p GROUP BY 1)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS customers, any_value(ca.k) AS customers_a,
       any_value(cb.k) AS customers_b,
       count(*) * (SELECT count(DISTINCT customer_name) FROM p) / (any_value(ca.k) * any_value(cb.k)) AS lift
FROM p a JOIN p b ON a.customer_name = b.customer_name AND a.product < b.product
JOIN c ca ON ca.product = a.product JOIN c cb ON cb.product = b.product GROUP BY 1, 2
"""


def products_bought_together_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return products_bought_together(sales(spark, base_dir))
