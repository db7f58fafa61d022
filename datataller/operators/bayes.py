"""Multinomial naive Bayes from aggregates.

Fitting is two grouped counts (documents per class, term occurrences per
class and term); prediction is a join on term and a grouped sum, so no
step collects a matrix.  The prior is the plain share ``n_c / n`` of
training documents (token-less ones included) and the likelihood is
``(N_ct + alpha) / (N_c + alpha |V|)``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from datataller.operators.joins import join_with_frequent_apart

# Largest number of classes handled; the class list is read to the driver
# and attached to every scored document.
MAX_CLASSES = 10_000


class NaiveBayesModel:
    """Fitted state: per-class priors and token totals, sparse per-class term
    counts, the vocabulary size and the smoothing constant."""

    def __init__(self, classes: DataFrame, term_stats: DataFrame, vocab_size: int,
                 alpha: float, labels: list[str]):
        self.classes = classes          # label, docs, log_prior, tokens, log_denominator
        self.term_stats = term_stats    # label, term, count  (non-zero only)
        self.vocab_size = vocab_size
        self.alpha = alpha
        self.labels = labels

    def log_likelihoods(self, vocab: DataFrame) -> DataFrame:
        """Full ``(label, term, log_prior, log_likelihood)`` table over the
        vocabulary, unseen class-term pairs included."""
        grid = vocab.select("term", F.explode(F.array(*[F.lit(c) for c in self.labels])).alias("label"))
        return (grid.join(self.term_stats, ["label", "term"], "left")
                .join(F.broadcast(self.classes), "label", "inner")
                .select("label", "term", "log_prior",
                        (F.log(F.coalesce(F.col("count"), F.lit(0)) + F.lit(self.alpha))
                         - F.col("log_denominator")).alias("log_likelihood")))


def naive_bayes_fit(labels: DataFrame, counts: DataFrame, vocab: DataFrame,
                    id_col: str, label_col: str, alpha: float = 1.0) -> NaiveBayesModel:
    """Fit on training documents ``labels`` (id, label) and their term counts
    ``counts`` (id, term, n); other documents in ``counts`` and terms outside
    ``vocab`` are ignored."""
    vocab_size = vocab.count()
    docs = labels.select(F.col(id_col), F.col(label_col).alias("label"))
    priors = docs.groupBy("label").agg(F.count(F.lit(1)).alias("docs"))
    # The sums are far fewer than the counts, so terms are looked up after adding up.
    term_stats = (counts.join(docs, id_col, "inner")
                  .groupBy("label", "term").agg(F.sum("n").alias("count"))
                  .join(vocab.select("term"), "term", "left_semi").select("label", "term", "count").cache())
    tokens = term_stats.groupBy("label").agg(F.sum("count").alias("tokens"))
    total_docs = F.sum("docs").over(Window.partitionBy())
    classes = (priors.join(tokens, "label", "left")
               .select("label", "docs",
                       (F.log(F.col("docs")) - F.log(total_docs)).alias("log_prior"),
                       F.coalesce(F.col("tokens"), F.lit(0)).alias("tokens"))
               .withColumn("log_denominator",
                           F.log(F.col("tokens") + F.lit(alpha * vocab_size))))
    classes = classes.cache()
    label_rows = classes.select("label").collect()
    if len(label_rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes")
    labels_sorted = sorted(r.label for r in label_rows)
    if not labels_sorted:
        raise ValueError("no training documents")
    return NaiveBayesModel(classes, term_stats, vocab_size, alpha, labels_sorted)


def naive_bayes_predict(docs: DataFrame, counts: DataFrame, model: NaiveBayesModel,
                        id_col: str, decimals: int = 6) -> DataFrame:
    """``(id, predicted, score)`` for every document in ``docs``.  ``counts``
    must hold only vocabulary terms.  The score is the log prior plus the
    count-weighted log likelihoods; ties (after rounding to ``decimals``) go
    to the alphabetically first class.  Documents without vocabulary terms
    get the largest prior."""
    a = model.alpha
    ln_a = math.log(a)
    length = counts.groupBy(id_col).agg(F.sum("n").alias("_len"))
    base = (docs.select(id_col).join(length, id_col, "left")
            .select(id_col, F.coalesce(F.col("_len"), F.lit(0)).alias("_len"),
                    F.explode(F.array(*[F.lit(c) for c in model.labels])).alias("label"))
            .join(F.broadcast(model.classes.select("label", "log_prior", "log_denominator")),
                  "label", "inner")
            .select(id_col, "label", (F.col("log_prior") + F.col("_len") * (
                F.lit(ln_a) - F.col("log_denominator"))).alias("_base")))
    seen = (join_with_frequent_apart(counts, model.term_stats, "term")
            .groupBy(id_col, "label")
            .agg(F.sum(F.col("n") * (F.log(F.col("count") + F.lit(a)) - F.lit(ln_a))).alias("_seen")))
    scores = (base.join(seen, [id_col, "label"], "left")
              .select(id_col, "label",
                      (F.col("_base") + F.coalesce(F.col("_seen"), F.lit(0.0))).alias("score")))
    pick = F.min_by(F.struct("label", "score"),
                    F.struct(-F.round("score", decimals), F.col("label")))
    return (scores.groupBy(id_col).agg(pick.alias("_best"))
            .select(id_col, F.col("_best.label").alias("predicted"),
                    F.col("_best.score").alias("score")))


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: share of rows whose prediction equals the label."""
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))
