"""Customer-usage ETL: drop incomplete rows, add a yearly estimate, write
CSV; and reading CSV exports whose missing cells hold text tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from datataller.operators.columns import derive_scaled, drop_incomplete
from datataller.session import fresh_path
from datataller.sources.csv import csv_scan, csv_scan_by_header, csv_scan_checked, csv_scan_missing_tokens, csv_sink
from datataller.sources.publishing import publish, published
from datataller.sources.tables import SCHEMAS, read_table

OUTPUT_SCHEMA = T.StructType(SCHEMAS["customer_usage"].fields + [T.StructField("yearly_kwh", T.DoubleType())])
# Missing-value tokens recognised in customer-usage CSV exports.
USAGE_MISSING_TOKENS = ["", "NA", "N/A", "NULL", "NaN", "nan", "null", "#N/A", "<NA>", "None", "n/a"]


def consumption_etl(df: DataFrame, path: str) -> DataFrame:
    """Keep rows with no NULL or NaN, add ``yearly_kwh = monthly_kwh * 12``,
    write CSV into ``path`` (replacing it) and return the rows read back.
    A narrow job: no shuffle."""
    clean = derive_scaled(drop_incomplete(df), "monthly_kwh", 12, "yearly_kwh")
    csv_sink(clean, path)
    return csv_scan(df.sparkSession, path, OUTPUT_SCHEMA)


CONSUMPTION_ETL_SQL = """
SELECT *, monthly_kwh * 12 AS yearly_kwh FROM customer_usage
WHERE customer_id IS NOT NULL AND age IS NOT NULL AND NOT isnan(age)
  AND monthly_kwh IS NOT NULL AND NOT isnan(monthly_kwh) AND town IS NOT NULL
"""


def consumption_etl_job(spark: SparkSession, base_dir: str, csv_dir: str | None = None) -> DataFrame:
    """``csv_dir``: where the CSV files go; a new folder by default."""
    return consumption_etl(read_table(spark, base_dir, "customer_usage"),
                           csv_dir or fresh_path(spark, "consumption_etl"))


def read_usage_csv(spark: SparkSession, path: str) -> DataFrame:
    """Customer usage from CSV with missing-value tokens, typed by the
    declared schema; every token (and NaN) reads as NULL."""
    df = csv_scan_missing_tokens(spark, path, SCHEMAS["customer_usage"], USAGE_MISSING_TOKENS)
    return df.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if t == "double" else F.col(c)
                       for c, t in df.dtypes])


_TOKEN_LIST_SQL = ", ".join("'" + t + "'" for t in USAGE_MISSING_TOKENS)
CSV_MISSING_TOKENS_SCAN_SQL = f"""
SELECT customer_id, CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
       CASE WHEN isnan(monthly_kwh) THEN NULL ELSE monthly_kwh END AS monthly_kwh,
       CASE WHEN town IN ({_TOKEN_LIST_SQL}) THEN NULL ELSE town END AS town
FROM customer_usage
"""


def sales_import(spark: SparkSession, csv_path: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Import sales CSV files: good records go to ``clean_path``, typed, the others
    to ``quarantine_path`` with their text and a reason.  Both are Parquet tables that
    the import replaces; returns the clean one."""
    schema = SCHEMAS["retail_sales"]
    rows = csv_scan_checked(spark, csv_path, schema)
    rows.where("raw_record is null").select(*schema.names).write.mode("overwrite").parquet(clean_path)
    as_text = ", ".join(f"`{name}` string" for name in [*schema.names, "_more"])
    fields = F.from_csv("raw_record", as_text, {"escape": '"'})
    wrong_count = fields[schema.names[-1]].isNull() | fields["_more"].isNotNull()
    reason = F.when(wrong_count, f"not {len(schema)} fields").otherwise("a value does not fit its column")
    bad = rows.where("raw_record is not null").select("raw_record", reason.alias("reason"))
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(schema).parquet(clean_path)


EXPORT_SCHEMA = T.StructType(SCHEMAS["retail_sales"].fields + [T.StructField("channel", T.StringType())])


def sales_exports_merge_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Loads the sales exports in the folder ``base_dir``, CSV files of any mix of columns,
    orders and separators, into one table.  It replaces the table ``sales`` published
    under ``root`` (a new folder by default), which readers keep until the load is complete."""
    root = root or fresh_path(spark, "sales_exports")
    publish(spark, root, {"sales": lambda written: csv_scan_by_header(spark, base_dir, EXPORT_SCHEMA)}, "exports")
    return published(spark, root)[1]["sales"]
