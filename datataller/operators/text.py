"""Bag-of-words features: tokens, a sorted vocabulary and sparse counts.

The sparse document-term matrix is a long table ``(id, term, n)`` holding
only non-zero counts; the vocabulary is indexed in code-point order of the
terms without a size cap or frequency threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datataller.functions.text import tokens
from datataller.operators.ordering import global_positions


def tokenize(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per token occurrence: ``id, position`` (0-based), ``token``."""
    return (df.select(id_col, F.posexplode(tokens(text_col)).alias("position", "token"))
            .withColumn("position", F.col("position").cast("int")))


def term_counts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Sparse counts: one row per document and distinct term, ``n`` >= 1."""
    return (df.select(id_col, F.explode(tokens(text_col)).alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("n")))


def vocabulary(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every distinct term with ``term_index`` (0-based rank in code-point
    order), ``documents`` containing it and total ``occurrences``."""
    counts = term_counts(df, id_col, text_col)
    return vocabulary_from_counts(counts)


def vocabulary_from_counts(counts: DataFrame) -> DataFrame:
    """Vocabulary of an ``(id, term, n)`` table, see :func:`vocabulary`."""
    per_term = counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("n").alias("occurrences"))
    ranked = global_positions(per_term, ["term"], out="_pos")
    return ranked.select("term", (F.col("_pos") - 1).alias("term_index"),
                         "documents", "occurrences")


def term_counts_frozen(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Counts restricted to a fitted vocabulary, with its ``term_index``;
    terms outside it are dropped."""
    return counts.join(vocab.select("term", "term_index"), "term", "inner")
