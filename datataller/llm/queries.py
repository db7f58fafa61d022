"""The operators applied to a folder of Parquet tables, with production settings.

Each function takes ``(spark, base_dir)``, reads whole tables from
``<base_dir>/<table>.parquet`` and returns the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from datataller.session import fresh_path

from . import (alignment, decontamination, hard_negatives, language, licenses, packing, pseudonyms, quality_classifier,
               quality_rules, repeats, sharding, simhash, warc)

TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SHARDS = 40
# Parts of a table that are added to the passage index one after another.
PASSAGE_BATCHES = 3
# Sets the pseudonyms of the stored tables; pass another one where they must not be undone.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY", "datataller")


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's longest overlap with every benchmark item it quotes."""
    return decontamination.benchmark_overlaps(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, as pieces."""
    return packing.pack_documents(table(spark, base_dir, "documents"), tokenizer_path(), 1024, with_ids=False)


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each document names or contains."""
    return licenses.recognise_licences(table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents dealt to 40 shards whose row counts differ by at most one."""
    docs = table(spark, base_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"))
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, base_dir, "documents"), shingle=3)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge_quality(table(spark, base_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, with personal data replaced by keyed pseudonyms."""
    return pseudonyms.pseudonymise(table(spark, base_dir, "documents"), PSEUDONYM_KEY)


def _fold(folds: int) -> Column:
    """Part of the documents that a row belongs to, for held-out measurements."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = table(spark, base_dir, "documents")
    model = language.learn_languages(docs.where(_fold(4) != 2))
    found = language.identify_languages(docs, model, with_spans=False)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds."""
    docs = table(spark, base_dir, "documents")
    model = quality_classifier.learn_quality(docs, table(spark, base_dir, "labels").where(_fold(3) != 1))
    found = quality_classifier.score_quality(docs, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages seen earlier."""
    left = repeats.remove_repeats(table(spark, base_dir, "documents"), PASSAGE_BATCHES)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer lie over each other
    in every document, and how common their pairings are in the whole table."""
    tokenizers = alignment.read_tokenizers(
        tokenizer_path(), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER))
    found = alignment.token_groups(table(spark, base_dir, "documents"), tokenizers)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = alignment.with_link_counts(found.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written as web archives, as the records read back from them."""
    folder = fresh_path(spark, "web-archive")
    warc.write_warc(table(spark, base_dir, "pages"), folder)
    return warc.read_warc(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mined_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every 50th embedding and its nearest rows of the same label.
    Components become whole numbers, so that scores are exact; every seventh row gets
    the next label, as a stand-in for wrong labels."""
    rows = table(spark, base_dir, "embeddings")
    vec_id, label = F.col("vec_id"), F.col("label").cast("long")
    whole = F.transform("embedding", lambda x: F.when(F.abs(x.cast("double")) < float("inf"),
                                                      F.floor(256 * x.cast("double")).cast("double")))
    vectors = rows.select("vec_id", F.when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label).alias("label"),
                          whole.alias("vector"))
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)
