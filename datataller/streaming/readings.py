"""Streaming consumption per town from arriving meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from datataller.operators.ranking import latest_by_key
from datataller.sources import versions
from datataller.sources.tables import SCHEMAS
from datataller.streaming.common import batch_number, read_landing, run_until_caught_up, start_batches

DAILY_SCHEMA = T.StructType([T.StructField("town", T.StringType()), T.StructField("day", T.DateType()),
                             T.StructField("readings", T.LongType()), T.StructField("kwh", T.LongType())])


def daily_consumption_stream(spark: SparkSession, landing: str, checkpoint: str, output: str,
                             files_per_batch: int | None = None, once: bool = True):
    """Daily readings and kWh per town, each ``reading_id`` counted once
    however late or often it arrives (deduplication state lives in the
    checkpoint).  Updated day totals of each micro-batch are written to the
    output log under the batch id; :func:`daily_consumption` reads the
    latest value of every (town, day)."""
    stream = read_landing(spark, landing, SCHEMAS["meter_readings"], files_per_batch)
    totals = (stream.dropDuplicates(["reading_id"])
              .where(F.col("town").isNotNull())
              .groupBy("town", F.to_date("read_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("readings"),
                   F.coalesce(F.sum("kwh"), F.lit(0)).cast("bigint").alias("kwh")))

    def write(batch: DataFrame, batch_id: int) -> None:
        versions.write_batches(batch, output, F.lit(batch_id))

    query = start_batches(totals, checkpoint, write, output_mode="update", once=once)
    if once:
        run_until_caught_up(query)
    return query


def daily_consumption(spark: SparkSession, output: str) -> DataFrame:
    """Current day totals: the value of each (town, day) from its latest
    micro-batch."""
    log = versions.read_log(spark, output, DAILY_SCHEMA).withColumn("_n", batch_number())
    return latest_by_key(log.drop(versions.BATCH_COLUMN), ["town", "day"], ["_n"]).drop("_n")


def hourly_consumption_stream(spark: SparkSession, landing: str, checkpoint: str, output: str,
                              lateness: str = "6 hours", files_per_batch: int | None = None,
                              once: bool = True):
    """Hourly readings and kWh per town with event-time windows on
    ``read_at``.  A window is emitted once the watermark (latest reading
    time seen minus ``lateness``) passes its end; readings arriving after
    that are dropped.  Repeated deliveries within the allowance count once.
    The file sink commits each window exactly once."""
    stream = read_landing(spark, landing, SCHEMAS["meter_readings"], files_per_batch)
    # Watermarks need a zoned timestamp; the session time zone is UTC.
    windows = (stream.withColumn("_event", F.col("read_at").cast("timestamp"))
               .withWatermark("_event", lateness)
               .dropDuplicatesWithinWatermark(["reading_id"])
               .where(F.col("town").isNotNull())
               .groupBy("town", F.window("_event", "1 hour").alias("w"))
               .agg(F.count(F.lit(1)).alias("readings"),
                    F.coalesce(F.sum("kwh"), F.lit(0)).cast("bigint").alias("kwh"))
               .select("town", F.col("w.start").cast("timestamp_ntz").alias("hour_start"),
                       F.col("w.end").cast("timestamp_ntz").alias("hour_end"),
                       "readings", "kwh"))
    writer = (windows.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", output))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        run_until_caught_up(query)
    return query
