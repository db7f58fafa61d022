"""Declared schemas of the shop's raw tables and a Parquet reader for them.

Jobs never infer schemas: a declared schema keeps types stable when a file
arrives with a column missing or an integer column written as double, and
lets Spark skip the inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, D, S = T.LongType(), T.DoubleType(), T.StringType()
TS, DT, I = T.TimestampNTZType(), T.DateType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customer_profiles": _schema(
        ("customer_id", L), ("age", L), ("city", S), ("purchases", L),
        ("total_value", L), ("signup_date", DT)),
    "customer_usage": _schema(
        ("customer_id", L), ("age", D), ("monthly_kwh", D), ("town", S)),
    "churn_records": _schema(
        ("customer_id", L), ("age", L), ("tenure_months", L), ("service_usage", L),
        ("monthly_payment", L), ("churn", L)),
    "meter_readings": _schema(
        ("reading_id", L), ("customer_id", L), ("town", S), ("month", S), ("kwh", L),
        ("read_at", TS), ("received_at", TS)),
    "retail_sales": _schema(
        ("sale_id", L), ("customer_name", S), ("city", S), ("product", S),
        ("sale_date", DT), ("amount", L), ("loaded_at", TS)),
    "support_messages": _schema(
        ("message_id", L), ("customer_id", L), ("received_at", TS), ("channel", S),
        ("message", S), ("category", S)),
    "weather_locations": _schema(
        ("location_id", L), ("location_name", S), ("latitude", D), ("longitude", D),
        ("elevation_m", D), ("active", T.BooleanType())),
    "weather_responses": _schema(
        ("response_id", L), ("location_id", L), ("url", S), ("fetched_at", TS),
        ("status", I), ("content_type", S), ("body", S)),
    "product_pages": _schema(
        ("page_id", L), ("url", S), ("fetched_at", TS), ("status", I),
        ("content_type", S), ("body", T.BinaryType())),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the shop's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
