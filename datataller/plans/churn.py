"""Churn model: seeded hold-out split, L2 logistic regression, scoring,
hold-out accuracy and churn rate by tenure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datataller.functions.text import tokens
from datataller.operators.columns import drop_columns
from datataller.operators.logistic import logistic_fit, logistic_predict, weights_dict
from datataller.operators.ranking import equal_count_bins
from datataller.operators.split import train_test_split
from datataller.operators.word_weights import fit_word_weights, word_probabilities
from datataller.session import fresh_path, stored
from datataller.sources.tables import read_table

FEATURES = ["age", "tenure_months", "service_usage", "monthly_payment"]
LABEL = "churn"
SEED, TEST_SIZE = 42, 0.3


def churn_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "churn_records")


def churn_rate_by_tenure(df: DataFrame) -> DataFrame:
    """Customers, churned customers and churn rate per whole year of tenure."""
    return (df.groupBy(F.floor(F.col("tenure_months") / 12).cast("bigint").alias("tenure_year"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("churn") == 1).alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


CHURN_RATE_BY_TENURE_SQL = """
SELECT CAST(floor(tenure_months / 12) AS BIGINT) AS tenure_year, count(*) AS customers,
       count(*) FILTER (WHERE churn = 1) AS churned,
       count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate
FROM churn_records GROUP BY 1
"""


def churn_rate_by_tenure_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn_rate_by_tenure(churn_records(spark, base_dir))


def holdout_split(df: DataFrame) -> DataFrame:
    """``customer_id, is_test``: the seeded exact 70/30 assignment."""
    return train_test_split(df, "customer_id", TEST_SIZE, SEED)


HOLDOUT_SPLIT_SQL = """
WITH k AS (SELECT customer_id, md5('42:' || CAST(customer_id AS VARCHAR)) AS h FROM churn_records),
n AS (SELECT count(*) AS c FROM k)
SELECT customer_id, row_number() OVER (ORDER BY h, customer_id) <= (SELECT (c * 3 + 9) // 10 FROM n) AS is_test
FROM k
"""


def holdout_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return holdout_split(churn_records(spark, base_dir)).select("customer_id", "is_test")


def churn_model_weights(df: DataFrame, c: float = 1.0) -> DataFrame:
    """Weights and intercept of the churn model fitted on the training rows."""
    train = holdout_split(df).where(~F.col("is_test"))
    return logistic_fit(train, FEATURES, LABEL, c=c)


def churn_model_weights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn_model_weights(churn_records(spark, base_dir))


def churn_scoring(df: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Every record with its split flag, margin, probability and class."""
    split = holdout_split(df)
    if weights is None:
        weights = logistic_fit(split.where(~F.col("is_test")), FEATURES, LABEL)
    return (logistic_predict(split, weights_dict(weights))
            .select("customer_id", "is_test", "churn", "margin", "probability", "prediction"))


def churn_scoring_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn_scoring(churn_records(spark, base_dir))


def churn_probability_deciles(df: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Calibration of the churn model on the hold-out rows: test customers
    ordered by predicted probability (ties by ``customer_id``) and cut into
    ten equal-count deciles (decile ``d`` holds 0-based positions ``i`` with
    ``floor(10 i / n) = d - 1``), each with its customers, churned customers,
    observed churn rate and the mean, lowest and highest probability.

    Decile edges are exact order statistics of the probabilities (see
    ``equal_count_bins``), so ties, however many, are never sorted in one
    task."""
    test = churn_scoring(df, weights).where(F.col("is_test"))
    ranked = equal_count_bins(test, "probability", "customer_id", 10, out="decile")
    return (ranked.groupBy("decile")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("churn") == 1).alias("churned"),
                 F.avg("probability").alias("mean_probability"),
                 F.min("probability").alias("min_probability"),
                 F.max("probability").alias("max_probability"))
            .select("decile", F.col("customers").cast("bigint").alias("customers"),
                    F.col("churned").cast("bigint").alias("churned"),
                    (F.col("churned") / F.col("customers")).alias("churn_rate"),
                    "mean_probability", "min_probability", "max_probability"))


def churn_probability_deciles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn_probability_deciles(churn_records(spark, base_dir))


def churn_model_evaluation(df: DataFrame) -> DataFrame:
    """Train and test row counts and the hold-out accuracy."""
    scored = churn_scoring(df)
    return scored.agg(
        F.count_if(~F.col("is_test")).alias("train_rows"),
        F.count_if(F.col("is_test")).alias("test_rows"),
        (F.count_if(F.col("is_test") & (F.col("prediction") == F.col("churn")))
         / F.count_if(F.col("is_test"))).alias("accuracy"))


def churn_model_evaluation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn_model_evaluation(churn_records(spark, base_dir))


def churn_feature_selection(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Hold-out accuracy of the churn model with all features (``dropped`` null)
    and with each one left out in turn.  A feature that ``df`` lacks is an error."""
    split = holdout_split(df)
    fits = None
    for dropped in (None, *features):
        rows = drop_columns(split, [dropped]) if dropped else split
        kept = [name for name in features if name != dropped]
        weights = weights_dict(logistic_fit(rows.where(~F.col("is_test")), kept, LABEL))
        right = F.count_if(F.col("prediction") == F.col(LABEL))
        fit = logistic_predict(rows.where("is_test"), weights).agg(F.count("*").alias("test_rows"), right.alias("correct"))
        fit = fit.select(F.lit(dropped).cast("string").alias("dropped"), "test_rows", "correct",
                         (F.col("correct") / F.col("test_rows")).alias("accuracy"))
        fits = fit if fits is None else fits.union(fit)
    return fits


def churn_feature_selection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn_feature_selection(churn_records(spark, base_dir))


# ------------------------------------------------------------ risk from messages

def customer_words(messages: DataFrame) -> DataFrame:
    """``customer_id, word``: each distinct word of a customer's messages once."""
    return (messages.where("customer_id is not null")
            .select("customer_id", F.explode(tokens("message")).alias("word")).distinct())


def fit_message_risk(words: DataFrame, records: DataFrame) -> DataFrame:
    """Weights of all words that training customers used, see :func:`fit_word_weights`."""
    train = holdout_split(records).where("not is_test").select("customer_id", F.col(LABEL).alias("label"))
    used = words.groupBy("customer_id").agg(F.collect_list("word").alias("words"))
    return fit_word_weights(used.join(train, "customer_id"))


def message_risk_accuracy(scores: DataFrame, records: DataFrame) -> DataFrame:
    """Hold-out customers with messages and the share that is put in the right class."""
    test = holdout_split(records).where("is_test").join(scores, "customer_id")
    right = (F.col("probability") >= 0.5).cast("int") == F.col(LABEL)
    return test.agg(F.count("*").alias("test_customers"), F.avg(right.cast("double")).alias("accuracy"))


def churn_risk_from_messages(messages: DataFrame, records: DataFrame, output: str) -> DataFrame:
    """``customer_id, words, probability`` of leaving, for every customer with words.

    The new folder ``output`` gets the fitted ``weights``, which score later messages with
    :func:`word_probabilities`, the hold-out ``accuracy`` and the ``scores``."""
    spark = messages.sparkSession
    words = stored(customer_words(messages), "customer-words")
    fit_message_risk(words, records).write.parquet(f"{output}/weights")
    word_probabilities(words, "customer_id", spark.read.parquet(f"{output}/weights")).write.parquet(f"{output}/scores")
    scores = spark.read.parquet(f"{output}/scores")
    message_risk_accuracy(scores, records).write.parquet(f"{output}/accuracy")
    return scores


def churn_risk_from_messages_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """``output``: where weights, accuracy and scores go; a new folder by default."""
    return churn_risk_from_messages(read_table(spark, base_dir, "support_messages"), churn_records(spark, base_dir),
                                    output or fresh_path(spark, "churn_risk"))
