"""A star schema of current sales: facts with keys to customers, cities and
products, whose spelling variants are one member each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datataller.functions.text import name_key
from datataller.operators.ordering import global_positions
from datataller.plans.sales import sales, sales_latest_versions
from datataller.session import fresh_path

DIMENSIONS = {"customer": "customer_name", "city": "city", "product": "product"}


def member_name(column: str) -> F.Column:
    """Equal for all spellings of a name; null and blank names are one member."""
    return F.coalesce(name_key(column), F.lit(""))


def load_dimension(names: DataFrame, column: str, table: str, location: str) -> DataFrame:
    """Add the members that ``table`` lacks, with keys above those in use, and
    return it: ``key``, ``name`` and ``label``.  Known members keep their keys.
    A new table's files go to ``location``.  One load may run at a time."""
    spark = names.sparkSession
    found = names.groupBy(member_name(column).alias("name")).agg(F.coalesce(F.min(column), F.lit("")).alias("label"))
    options, used = {}, 0
    if spark.catalog.tableExists(table):
        known = spark.table(table)
        used = known.agg(F.max("key")).first()[0] or 0
        found = found.join(known.select("name"), "name", "left_anti")
    else:
        options = {"path": f"{location.rstrip('/')}/{table}"}
    new = global_positions(found, ["name"]).select((F.col("position") + used).alias("key"), "name", "label")
    new.write.mode("append").format("parquet").options(**options).saveAsTable(table)
    return spark.table(table)


def star_load(current: DataFrame, tables: str, location: str) -> DataFrame:
    """Load ``current`` (one row per sale) into ``<tables>_customer``, ``_city``,
    ``_product`` and the fact table ``<tables>_fact``, which is replaced."""
    spark, facts = current.sparkSession, current
    for dimension, column in DIMENSIONS.items():
        members = load_dimension(current.select(column), column, f"{tables}_{dimension}", location)
        members = members.select(F.col("key").alias(f"{dimension}_key"), F.col("name").alias(f"_{dimension}"))
        facts = facts.join(members, member_name(column) == F.col(f"_{dimension}"))
    keys = [f"{dimension}_key" for dimension in DIMENSIONS]
    (facts.select("sale_id", *keys, "sale_date", "amount").write.mode("overwrite").format("parquet")
     .option("path", f"{location.rstrip('/')}/{tables}_fact").saveAsTable(f"{tables}_fact"))
    return spark.table(f"{tables}_fact")


def star_load_job(spark: SparkSession, base_dir: str, tables: str = "sales_star", location: str | None = None) -> DataFrame:
    """``tables``: how the four tables' names start; ``location``: folder for the
    files of new tables, a new one by default."""
    return star_load(sales_latest_versions(sales(spark, base_dir)), tables, location or fresh_path(spark, "star"))
