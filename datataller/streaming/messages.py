"""Streaming routing of arriving support messages with a fitted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from datataller.plans.messages import classify_text, load_message_model
from datataller.sources import versions
from datataller.sources.tables import SCHEMAS
from datataller.streaming.common import read_landing, run_until_caught_up, start_batches

ROUTE_SCHEMA = T.StructType([T.StructField("message_id", T.LongType()),
                             T.StructField("category", T.StringType())])


def route_stream(spark: SparkSession, landing: str, checkpoint: str, output: str, model_path: str,
                 files_per_batch: int | None = None, once: bool = True):
    """Classify each arriving unlabelled message once with the model saved
    at ``model_path`` (loaded once, never refitted).  Routes of a batch
    replace that batch's partition of ``output``."""
    vocab, model = load_message_model(spark, model_path)
    vocab = vocab.cache()
    stream = read_landing(spark, landing, SCHEMAS["support_messages"], files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        todo = batch.where(F.col("category").isNull()).select("message_id", "message")
        versions.write_batches(classify_text(todo, vocab, model), output, F.lit(batch_id))

    query = start_batches(stream, checkpoint, handle, once=once)
    if once:
        run_until_caught_up(query)
    return query


def routed_messages(spark: SparkSession, output: str) -> DataFrame:
    """All routes written so far, one per message."""
    return versions.read_log(spark, output, ROUTE_SCHEMA).drop(versions.BATCH_COLUMN)
