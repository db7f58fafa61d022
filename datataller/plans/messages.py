"""Support messages: tokens, vocabulary, sparse counts, a multinomial naive
Bayes router with hold-out evaluation, volume and term reports, and a CSV
round trip.

Labelled messages (non-null ``category``) train and test the model; the
vocabulary covers every labelled message, test rows included.  Messages
with a NULL category are the ones to route.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from datataller.functions.text import TOKEN_PATTERN, tokens
from datataller.operators.bayes import NaiveBayesModel, naive_bayes_fit, naive_bayes_predict
from datataller.operators.joins import join_with_frequent_apart
from datataller.operators.ranking import top_k_per_group
from datataller.operators.split import train_test_split
from datataller.operators.text import term_counts, term_counts_frozen, tokenize, vocabulary_from_counts
from datataller.session import fresh_path
from datataller.sources.csv import csv_scan, csv_sink
from datataller.sources.tables import SCHEMAS, read_table

ID, TEXT, LABEL = "message_id", "message", "category"
SEED, TEST_SIZE = 42, 0.3


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "support_messages")


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col(LABEL).isNotNull())


def unlabelled(df: DataFrame) -> DataFrame:
    return df.where(F.col(LABEL).isNull())


# ------------------------------------------------------------------ features

def message_tokens(df: DataFrame) -> DataFrame:
    """One row per token occurrence of every message."""
    return tokenize(df, ID, TEXT)


_TOKENS_SQL = f"regexp_extract_all(lower(message), '{TOKEN_PATTERN}')"
MESSAGE_TOKENS_SQL = f"""
SELECT message_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS token
FROM (SELECT message_id, {_TOKENS_SQL} AS t FROM support_messages WHERE message IS NOT NULL)
"""


def message_tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return message_tokens(messages(spark, base_dir))


def message_term_counts(df: DataFrame) -> DataFrame:
    """Sparse document-term counts of all messages."""
    return term_counts(df, ID, TEXT)


MESSAGE_TERM_COUNTS_SQL = f"""
SELECT message_id, term, count(*) AS n
FROM (SELECT message_id, unnest({_TOKENS_SQL}) AS term FROM support_messages) GROUP BY 1, 2
"""


def message_term_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return message_term_counts(messages(spark, base_dir))


def message_vocabulary(df: DataFrame) -> DataFrame:
    """Sorted vocabulary of labelled messages with dense index and
    frequencies."""
    return vocabulary_from_counts(term_counts(labelled(df), ID, TEXT))


MESSAGE_VOCABULARY_SQL = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, count(*) AS documents, sum(n) AS occurrences
FROM (SELECT message_id, term, count(*) AS n
      FROM (SELECT message_id, unnest({_TOKENS_SQL}) AS term FROM support_messages WHERE category IS NOT NULL)
      GROUP BY 1, 2)
GROUP BY term
"""


def message_vocabulary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return message_vocabulary(messages(spark, base_dir))


def unlabelled_term_counts(df: DataFrame) -> DataFrame:
    """Counts of unlabelled messages against the labelled vocabulary."""
    return (term_counts_frozen(term_counts(unlabelled(df), ID, TEXT), message_vocabulary(df))
            .select(ID, "term", "term_index", "n"))


UNLABELLED_TERM_COUNTS_SQL = f"""
WITH v AS ({MESSAGE_VOCABULARY_SQL})
SELECT c.message_id, c.term, v.term_index, c.n
FROM (SELECT message_id, term, count(*) AS n
      FROM (SELECT message_id, unnest({_TOKENS_SQL}) AS term FROM support_messages WHERE category IS NULL)
      GROUP BY 1, 2) c JOIN v USING (term)
"""


def unlabelled_term_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unlabelled_term_counts(messages(spark, base_dir))


# ------------------------------------------------------------------ the model

@dataclass
class MessageModel:
    """Everything fitted once: split labelled rows, vocabulary, counts
    restricted to it, and the naive Bayes state."""
    split: DataFrame          # labelled rows with is_test
    vocab: DataFrame          # term, term_index, documents, occurrences
    counts: DataFrame         # message_id, term, n for all messages, vocabulary terms only
    model: NaiveBayesModel
    cached: tuple = ()        # persisted tables behind the fields above

    def release(self) -> None:
        """Drop the cached token counts and vocabulary once the results
        that use them have been written."""
        for table in self.cached:
            table.unpersist()


def fit_message_model(df: DataFrame, alpha: float = 1.0) -> MessageModel:
    """Split labelled messages (seeded 70/30 by id), build the vocabulary of
    all labelled messages and fit naive Bayes on the training rows."""
    lab = labelled(df).select(ID, LABEL)
    split = train_test_split(lab, ID, TEST_SIZE, SEED)
    # Token counts feed the vocabulary, the fit and every prediction, so they
    # are kept (memory, then disk) instead of re-tokenising each time.  They are
    # dealt by message, so that joins and sums by message leave them in place.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    all_counts = term_counts(df.select(ID, TEXT).repartition(parts, ID), ID, TEXT).persist(StorageLevel.MEMORY_AND_DISK)
    lab_counts = all_counts.join(lab.select(ID), ID, "left_semi")
    vocab = vocabulary_from_counts(lab_counts).persist(StorageLevel.MEMORY_AND_DISK)
    counts = (join_with_frequent_apart(all_counts, vocab.select("term"), "term").select(ID, "term", "n")
              .repartition(parts, ID).persist(StorageLevel.MEMORY_AND_DISK))
    train = split.where(~F.col("is_test")).select(ID, LABEL)
    model = naive_bayes_fit(train, counts, vocab, ID, LABEL, alpha)
    return MessageModel(split, vocab, counts, model, (all_counts, vocab, counts, model.term_stats))


def route_messages(fitted: MessageModel, docs: DataFrame) -> DataFrame:
    """``message_id, predicted, score`` for the given messages."""
    counts = fitted.counts.join(docs.select(ID), ID, "left_semi")
    return naive_bayes_predict(docs.select(ID), counts, fitted.model, ID)


def message_class_model(df: DataFrame) -> DataFrame:
    """``category, term, log_prior, log_likelihood`` for every training
    category and vocabulary term."""
    fitted = fit_message_model(df)
    return (fitted.model.log_likelihoods(fitted.vocab)
            .withColumnRenamed("label", LABEL).select(LABEL, "term", "log_prior", "log_likelihood"))


def _model_ctes() -> str:
    return f"""
lab AS (SELECT message_id, message, category FROM support_messages WHERE category IS NOT NULL),
k AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(message_id AS VARCHAR)), message_id) AS r,
             count(*) OVER () AS c FROM lab),
split AS (SELECT message_id, category, r <= (c * 3 + 9) // 10 AS is_test FROM k),
cnt AS (SELECT message_id, term, count(*) AS n
        FROM (SELECT message_id, unnest({_TOKENS_SQL}) AS term FROM support_messages) GROUP BY 1, 2),
vocab AS (SELECT DISTINCT term FROM cnt WHERE message_id IN (SELECT message_id FROM lab)),
vsize AS (SELECT count(*) AS v FROM vocab),
train AS (SELECT message_id, category FROM split WHERE NOT is_test),
prior AS (SELECT category, ln(count(*) / (SELECT count(*) FROM train)) AS log_prior FROM train GROUP BY 1),
ct AS (SELECT t.category, c.term, sum(c.n) AS n FROM cnt c JOIN train t USING (message_id)
       WHERE c.term IN (SELECT term FROM vocab) GROUP BY 1, 2),
tot AS (SELECT p.category, coalesce(sum(ct.n), 0) AS tokens FROM prior p LEFT JOIN ct USING (category) GROUP BY 1),
ll AS (SELECT p.category, v.term, p.log_prior,
              ln((coalesce(ct.n, 0) + 1) / (tot.tokens + (SELECT v FROM vsize))) AS log_likelihood
       FROM prior p CROSS JOIN vocab v JOIN tot USING (category)
       LEFT JOIN ct ON ct.category = p.category AND ct.term = v.term)"""


MESSAGE_CLASS_MODEL_SQL = f"WITH {_model_ctes()} SELECT category, term, log_prior, log_likelihood FROM ll"


def _scores_sql(docs: str) -> str:
    return f"""WITH {_model_ctes()},
docs AS ({docs}),
sc AS (SELECT d.message_id, p.category,
              p.log_prior + coalesce((SELECT sum(c.n * l.log_likelihood) FROM cnt c JOIN ll l
                                      ON l.term = c.term AND l.category = p.category
                                      WHERE c.message_id = d.message_id), 0) AS score
       FROM docs d CROSS JOIN prior p),
best AS (SELECT message_id, category AS predicted, score FROM (
           SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY round(score, 6) DESC, category) AS rk
           FROM sc) WHERE rk = 1)"""


MESSAGE_HOLDOUT_PREDICTIONS_SQL = _scores_sql(
    "SELECT message_id FROM split WHERE is_test") + """
SELECT b.message_id, s.category, b.predicted, b.score, b.predicted = s.category AS correct
FROM best b JOIN split s USING (message_id)"""

MESSAGE_CONFUSION_MATRIX_SQL = _scores_sql(
    "SELECT message_id FROM split WHERE is_test") + """
SELECT s.category, b.predicted, count(*) AS messages
FROM best b JOIN split s USING (message_id) GROUP BY 1, 2"""

MESSAGE_CLASSIFIER_ACCURACY_SQL = _scores_sql(
    "SELECT message_id FROM split WHERE is_test") + """
SELECT (SELECT count(*) FROM split WHERE NOT is_test) AS train_rows,
       (SELECT count(*) FROM split WHERE is_test) AS test_rows,
       count(*) FILTER (WHERE b.predicted = s.category) AS correct,
       count(*) FILTER (WHERE b.predicted = s.category) / count(*) AS accuracy
FROM best b JOIN split s USING (message_id)"""

MESSAGE_ROUTING_SQL = _scores_sql(
    "SELECT message_id FROM support_messages WHERE category IS NULL") + """
SELECT message_id, predicted AS category FROM best"""


def message_class_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return message_class_model(messages(spark, base_dir))


def message_holdout_predictions(df: DataFrame, fitted: MessageModel | None = None) -> DataFrame:
    """Predicted and true category of every hold-out message."""
    fitted = fitted or fit_message_model(df)
    test = fitted.split.where(F.col("is_test"))
    return (route_messages(fitted, test).join(test.select(ID, LABEL), ID, "inner")
            .select(ID, LABEL, "predicted", "score",
                    (F.col("predicted") == F.col(LABEL)).alias("correct")))


def message_holdout_predictions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return message_holdout_predictions(messages(spark, base_dir))


def message_confusion_matrix(df: DataFrame, fitted: MessageModel | None = None) -> DataFrame:
    """Hold-out messages per (true category, predicted category); pairs
    that never occur are absent."""
    preds = message_holdout_predictions(df, fitted)
    return (preds.groupBy(LABEL, "predicted").agg(F.count(F.lit(1)).alias("messages"))
            .select(LABEL, "predicted", F.col("messages").cast("bigint").alias("messages")))


def message_confusion_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return message_confusion_matrix(messages(spark, base_dir))


def message_classifier_accuracy(df: DataFrame, fitted: MessageModel | None = None) -> DataFrame:
    """One row: training rows, test rows, correct predictions, accuracy."""
    fitted = fitted or fit_message_model(df)
    preds = message_holdout_predictions(df, fitted)
    sizes = fitted.split.agg(F.count_if(~F.col("is_test")).alias("train_rows"),
                             F.count_if(F.col("is_test")).alias("test_rows"))
    correct = preds.agg(F.count_if(F.col("correct")).alias("correct"))
    return (sizes.join(correct, how="inner")
            .select("train_rows", "test_rows", "correct",
                    (F.col("correct") / F.col("test_rows")).alias("accuracy")))


def message_classifier_accuracy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return message_classifier_accuracy(messages(spark, base_dir))


@dataclass
class RoutingResult:
    routes: DataFrame         # message_id, category
    accuracy: DataFrame       # train_rows, test_rows, correct, accuracy
    fitted: MessageModel


def message_routing(df: DataFrame, model_path: str | None = None) -> RoutingResult:
    """Fit the router, evaluate it on the hold-out rows and assign a category
    to every unlabelled message.  With ``model_path`` the vocabulary and the
    fitted tables are saved there for routing later messages."""
    fitted = fit_message_model(df)
    routes = (route_messages(fitted, unlabelled(df))
              .select(ID, F.col("predicted").alias(LABEL)))
    if model_path:
        save_message_model(fitted, model_path)
    return RoutingResult(routes, message_classifier_accuracy(df, fitted), fitted)


def save_message_model(fitted: MessageModel, path: str) -> None:
    """Store vocabulary, class table and class-term counts as Parquet."""
    fitted.vocab.write.mode("overwrite").parquet(f"{path}/vocabulary")
    fitted.model.classes.write.mode("overwrite").parquet(f"{path}/classes")
    fitted.model.term_stats.write.mode("overwrite").parquet(f"{path}/term_counts")


def load_message_model(spark: SparkSession, path: str, alpha: float = 1.0) -> tuple[DataFrame, NaiveBayesModel]:
    """Vocabulary and naive Bayes state saved by :func:`save_message_model`."""
    vocab = spark.read.parquet(f"{path}/vocabulary")
    classes = spark.read.parquet(f"{path}/classes").cache()
    term_stats = spark.read.parquet(f"{path}/term_counts")
    labels = sorted(r.label for r in classes.select("label").collect())
    return vocab, NaiveBayesModel(classes, term_stats, vocab.count(), alpha, labels)


def classify_text(docs: DataFrame, vocab: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """``message_id, category`` for new messages with a fitted vocabulary
    and model; terms outside the vocabulary are ignored."""
    counts = term_counts_frozen(term_counts(docs, ID, TEXT), vocab).select(ID, "term", "n")
    return (naive_bayes_predict(docs.select(ID), counts, model, ID)
            .select(ID, F.col("predicted").alias(LABEL)))


def message_routing_job(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Routes of the unlabelled messages.  The model and, in ``accuracy``, its
    hold-out accuracy are stored under ``model_path`` (a new folder by default)."""
    model_path = model_path or fresh_path(spark, "message_model")
    result = message_routing(messages(spark, base_dir), model_path)
    result.accuracy.write.mode("overwrite").parquet(f"{model_path}/accuracy")
    routes = fresh_path(spark, "message_routes")
    result.routes.write.parquet(routes)
    result.fitted.release()
    return spark.read.parquet(routes)


# ------------------------------------------------------------------ reports

def top_terms_by_category(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent terms of each labelled category."""
    per_doc = (labelled(df).select(ID, LABEL, F.explode(tokens(TEXT)).alias("term"))
               .groupBy(LABEL, "term", ID).agg(F.count(F.lit(1)).alias("n")))
    per_term = per_doc.groupBy(LABEL, "term").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("documents"))
    return top_k_per_group(per_term, [LABEL], [F.desc("occurrences"), F.asc("term")], k) \
        .select(LABEL, "rank", "term", "occurrences", "documents")


TOP_TERMS_BY_CATEGORY_SQL = f"""
SELECT category, CAST(rank AS INTEGER) AS rank, term, occurrences, documents FROM (
  SELECT category, term, sum(n) AS occurrences, count(*) AS documents,
         row_number() OVER (PARTITION BY category ORDER BY sum(n) DESC, term) AS rank
  FROM (SELECT category, message_id, term, count(*) AS n
        FROM (SELECT category, message_id, unnest({_TOKENS_SQL}) AS term
              FROM support_messages WHERE category IS NOT NULL) GROUP BY 1, 2, 3)
  GROUP BY 1, 2) WHERE rank <= 10
"""


def top_terms_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_terms_by_category(messages(spark, base_dir))


def message_volume_by_channel(df: DataFrame) -> DataFrame:
    """Monthly volume per channel and category (NULL category = unlabelled)."""
    return (df.groupBy("channel", F.trunc(F.to_date("received_at"), "month").alias("month"), LABEL)
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.count_if(F.col("customer_id").isNull()).alias("anonymous"),
                 F.count_if(F.size(tokens(TEXT)) == 0).alias("empty")))


MESSAGE_VOLUME_BY_CHANNEL_SQL = f"""
SELECT channel, CAST(date_trunc('month', received_at) AS DATE) AS month, category, count(*) AS messages,
       count(DISTINCT customer_id) AS customers, count(*) FILTER (WHERE customer_id IS NULL) AS anonymous,
       count(*) FILTER (WHERE message IS NULL OR len({_TOKENS_SQL}) = 0) AS empty
FROM support_messages GROUP BY 1, 2, 3
"""


def message_volume_by_channel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return message_volume_by_channel(messages(spark, base_dir))


def support_contact_episodes(df: DataFrame, gap_days: int = 7) -> DataFrame:
    """Each customer's messages as episodes; one ends where the customer's next
    message comes more than ``gap_days`` days later.

    Messages within the same ``gap_days`` calendar days are never that far apart,
    so they are summed first, and only these sums are put in order: a customer
    with very many messages is no hot spot."""
    block = F.floor(F.datediff("received_at", F.lit("1970-01-01")) / gap_days)
    sums = (df.where(F.col("customer_id").isNotNull()).groupBy("customer_id", block.alias("_block"))
            .agg(F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"),
                 F.count(F.lit(1)).alias("messages"), F.collect_set("channel").alias("channels"),
                 F.collect_set(LABEL).alias("categories")))
    in_order = Window.partitionBy("customer_id").orderBy("_block")
    pause_ends = F.lag("last_at").over(in_order) + F.make_dt_interval(F.lit(gap_days))
    starts = F.coalesce(F.col("first_at") > pause_ends, F.lit(True))
    numbered = sums.withColumn("_starts", starts.cast("int")).withColumn("episode", F.sum("_starts").over(in_order).cast("int"))

    def distinct(sets: str) -> F.Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(sets)))).cast("bigint").alias(sets)

    return numbered.groupBy("customer_id", "episode").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("messages").alias("messages"),
        distinct("channels"), distinct("categories"))


SUPPORT_CONTACT_EPISODES_SQL = """
WITH m AS (SELECT *, lag(received_at) OVER (PARTITION BY customer_id ORDER BY received_at) AS before
           FROM support_messages WHERE customer_id IS NOT NULL),
e AS (SELECT *, CAST(sum(CASE WHEN before IS NULL OR received_at > before + INTERVAL 7 DAY THEN 1 ELSE 0 END)
                     OVER (PARTITION BY customer_id ORDER BY received_at) AS INTEGER) AS episode FROM m)
SELECT customer_id, episode, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS messages,
       count(DISTINCT channel) AS channels, count(DISTINCT category) AS categories
FROM e GROUP BY 1, 2
"""


def support_contact_episodes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return support_contact_episodes(messages(spark, base_dir))


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write the messages as CSV into ``path`` (replacing it) and read them
    back with the table's schema."""
    csv_sink(df, path)
    return csv_scan(df.sparkSession, path, SCHEMAS["support_messages"])


CSV_ROUND_TRIP_SQL = "SELECT * FROM support_messages"


def csv_round_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return csv_round_trip(messages(spark, base_dir), fresh_path(spark, "csv_round_trip"))
