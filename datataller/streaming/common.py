"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from datataller.sources import versions


def read_landing(spark: SparkSession, landing: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``landing``, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_batches(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                  output_mode: str = "append", once: bool = True) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def batch_number() -> F.Column:
    """The numeric micro-batch id of a log row."""
    return F.col(versions.BATCH_COLUMN).cast("long")
