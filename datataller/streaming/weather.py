"""Streaming ingestion of arriving weather replies into a weather table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datataller.plans.weather import INGEST_SCHEMA, parse_replies
from datataller.sources.tables import SCHEMAS
from datataller.streaming.common import read_landing, run_until_caught_up


def ingest_stream(spark: SparkSession, landing: str, checkpoint: str, output: str,
                  files_per_batch: int | None = None, once: bool = True):
    """Parse every arriving reply (bad ones with their error) and append it
    to the Parquet table at ``output``.  The file sink's commit log makes
    each reply land exactly once across failures and restarts."""
    stream = read_landing(spark, landing, SCHEMAS["weather_responses"], files_per_batch)
    writer = (parse_replies(stream).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", output))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        run_until_caught_up(query)
    return query


def weather_table(spark: SparkSession, output: str) -> DataFrame:
    """The committed rows of the streamed weather table."""
    return spark.read.schema(INGEST_SCHEMA).parquet(output)
