"""Quality rules: fixed limits, then robust multivariate outliers.

Each document becomes a few statistics.  Those outside fixed limits fail; the
others are compared with documents of their language and source.  For each such
group a minimum-covariance-determinant estimate finds the centre and covariance
of its most concentrated half, which junk cannot pull away, and documents too
far from it by Mahalanobis distance are rejected.  All steps are column
expressions and grouped sums.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Transformed statistics that are compared, and a standard deviation in their own
# unit that is added to each group's: some hardly vary among good documents, where
# a single odd character would else make an outlier.  Each is at most a tenth of
# the statistic's range, so that any of them can reject a document by itself.
FEATURES = {"word_length": 0.04, "symbol_share": 0.02, "repeat_share": 0.05, "dup_line_share": 0.1}
# Medians of the chi-square distribution by degrees of freedom.
CHI2_MEDIAN = {1: 0.455, 2: 1.386, 3: 2.366, 4: 3.357, 5: 4.351, 6: 5.348}
# And the values that one good document in a thousand exceeds.
CHI2_LIMIT = {1: 10.828, 2: 13.816, 3: 16.266, 4: 18.467, 5: 20.515, 6: 22.458}
CONCENTRATION_STEPS = 2
# Words and lines without repeats that every text is taken to have besides its own, for the
# shares of repeats: one line that occurs twice says much less about a short text.
MORE_WORDS, MORE_LINES = 100, 10
MAX_DISTANCE = CHI2_LIMIT[len(FEATURES)] ** 0.5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column, windows: Column) -> Column:
    """Words inside 3-word windows that occur twice or more, of ``windows`` windows.

    Sorted by their 64-bit hashes, equal windows stand side by side.
    """
    marked = F.transform(F.sequence(F.lit(0), windows - 1), lambda k: F.struct(
        F.xxhash64(words[k], words[k + 1], words[k + 2]).alias("hash"), k.alias("place")))

    def covered(places: Column) -> Column:
        # Windows that start less than three words apart overlap.
        overlaps = F.transform(places, lambda p, k: F.greatest(3 - (F.get(places, k + 1) - p), F.lit(0)))
        return 3 * F.size(places) - F.aggregate(overlaps, F.lit(0).cast("long"), lambda a, b: a + F.coalesce(b, F.lit(0)))

    def repeated(ordered: Column) -> Column:
        again = F.filter(ordered, lambda p, k: (p["hash"] == F.get(ordered, k - 1)["hash"])
                         | (p["hash"] == F.get(ordered, k + 1)["hash"]))
        return _let(F.sort_array(F.transform(again, lambda p: p["place"].cast("long"))), covered)

    return _let(F.sort_array(marked), repeated)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and counts over each whole text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.col("lang").cast("string").alias("lang"),
                       F.col("source").cast("string").alias("source"), text.alias("text"))
    words = F.split(F.btrim("text", F.lit(" \t\n\x0b\f\r")), SPACE)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(words: Column) -> Column:
        count = F.when(words[0] == "", 0).otherwise(F.size(words))
        repeats = F.when(F.size(words) >= 4, _repeat_words(words, F.size(words) - 2)).otherwise(0)
        return F.struct(count.cast("long").alias("n_words"), repeats.cast("long").alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    return rows.select(
        "doc_id", "lang", "source", _let(words, of_words).alias("of_words"), _let(lines, of_lines).alias("of_lines"),
        F.char_length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        (F.size(F.split("text", r"[#*$%&|<>]", -1)) - 1).cast("long").alias("n_symbols"),
    ).select("doc_id", "lang", "source", "of_words.*", "of_lines.*", "word_chars", "n_symbols")


def with_features(stats: DataFrame) -> DataFrame:
    """Adds the transformed statistics: the logarithm of the mean word length,
    and square roots of shares, whose spread depends little on their size."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return stats.withColumns({
        "word_length": F.log(chars / words),
        "symbol_share": F.sqrt(F.col("n_symbols") / chars),
        "repeat_share": F.col("n_repeat_words") / (F.col("n_words") + MORE_WORDS),
        "dup_line_share": F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + MORE_LINES)),
    })


def _of_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row with the columns of its language and source."""
    groups = groups.withColumnsRenamed({"lang": "group_lang", "source": "group_source"})
    same = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    return rows.join(groups, same, "left").drop("group_lang", "group_source")


def _estimate(core: DataFrame, scales: dict[str, float]) -> DataFrame:
    """Centre and Cholesky factor of the covariance of each group's rows."""
    names = list(scales)
    sums = [F.avg(a).alias(f"centre_{a}") for a in names]
    sums += [F.covar_pop(a, b).alias(f"cov_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names[:i + 1])]
    groups = core.groupBy("lang", "source").agg(*sums)
    for i, name in enumerate(names):
        for j in range(i + 1):
            rest = F.col(f"cov_{i}_{j}") + (scales[name] ** 2 if i == j else 0.0)
            for k in range(j):
                rest -= F.col(f"factor_{i}_{k}") * F.col(f"factor_{j}_{k}")
            groups = groups.withColumn(f"factor_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"factor_{j}_{j}"))
    return groups.drop(*(c for c in groups.columns if c.startswith("cov_")))


def _with_distance(rows: DataFrame, groups: DataFrame, names: list[str]) -> DataFrame:
    """Adds the squared Mahalanobis distance ``distance2`` from the group's centre."""
    rows, parts = _of_group(rows, groups), []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"centre_{name}")
        for j in range(i):
            rest -= F.col(f"factor_{i}_{j}") * F.col(f"white_{j}")
        rows = rows.withColumn(f"white_{i}", rest / F.col(f"factor_{i}_{i}"))
        parts.append(F.col(f"white_{i}") * F.col(f"white_{i}"))
    return rows.withColumn("distance2", sum(parts[1:], parts[0]))


def robust_distances(rows: DataFrame, scales: dict[str, float]) -> DataFrame:
    """Adds ``distance`` of each row from the bulk of its ``lang`` and ``source``.

    ``scales`` names the statistics to compare and the deviation added to each.
    Starting from the rows nearest to the group's medians, each step keeps the
    half of the group nearest to the last estimate and estimates again, which
    never raises the covariance determinant.  Only groups' figures are kept
    between steps.  Medians are approximate (relative rank error 0.0001).
    """
    names = list(scales)
    median = [F.percentile_approx(name, 0.5).alias(f"centre_{name}") for name in names]
    fixed = [F.lit(scales[a] if i == j else 0.0).alias(f"factor_{i}_{j}")
             for i, a in enumerate(names) for j in range(i + 1)]
    groups = rows.groupBy("lang", "source").agg(*median).select("*", *fixed)
    for step in range(CONCENTRATION_STEPS + 1):
        groups = stored(groups, "outlier-groups")
        measured = _with_distance(rows, groups, names)
        half = measured.groupBy("lang", "source").agg(F.percentile_approx("distance2", 0.5).alias("half"))
        half = stored(half, "outlier-halves")
        if step < CONCENTRATION_STEPS:
            groups = _estimate(_of_group(measured, half).where("distance2 <= half"), scales)
    # The covariance of half a group is too small; its median distance tells by how much.
    spread = F.greatest(F.lit(1.0), F.col("half") / CHI2_MEDIAN[len(names)])
    return _of_group(measured, half).select(*rows.columns, F.sqrt(F.col("distance2") / spread).alias("distance"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed``, ``distance``
    and ``kept``.

    ``base_failed``: under 50 words, or over half the words in repeated 3-word
    windows.  Outliers are sought among the others, per ``lang`` and ``source``
    (nulls form groups of their own).  Null text counts as empty and fails; a
    group of one document, or of equal ones, has no outliers; repeated rows are
    judged alike; an empty table gives an empty result; other columns are ignored.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stats = stored(with_features(document_statistics(docs)).withColumn("base_failed", base_failed), "quality-statistics")
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    passed = robust_distances(stats.where("not base_failed"), FEATURES)
    failed = stats.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return passed.union(failed).select(
        *counts, F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(False)).alias("kept"), "distance")


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Documents that the rules keep, all columns kept.  Each row is judged by
    itself, whatever its ``doc_id``: equal text, language and source mean an equal
    verdict, so rejected rows are found again by a 64-bit digest of the three."""
    values = [F.col(name).cast("string") for name in ("text", "lang", "source")]
    digest = F.xxhash64(*values, *(value.isNull() for value in values))
    judged = judge_quality(docs.select(digest.alias("doc_id"), *(v.alias(n) for v, n in zip(values, ("text", "lang", "source")))))
    rejected = judged.where("not kept").select(F.col("doc_id").alias("rejected")).distinct()
    return docs.join(rejected, digest == rejected["rejected"], "left_anti")
