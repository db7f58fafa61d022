import random

import numpy as np
import pytest

from datataller.functions.text import month_ordinal
from datataller.operators.ordering import global_positions, range_parts
from datataller.operators.ranking import equal_count_bins
from datataller.operators.text import tokenize, vocabulary


def test_tokens_keep_accents_and_numbers(spark):
    df = spark.createDataFrame([(1, "¿La CONEXIÓN y el año_2 m² a 5g?"), (2, None), (3, ""), (4, "!! ?")],
                               "id long, text string")
    rows = tokenize(df, "id", "text").orderBy("id", "position").collect()
    assert [r.token for r in rows] == ["la", "conexión", "el", "año_2", "m²", "5g"]
    assert [r.position for r in rows] == list(range(6))


def test_vocabulary_is_dense_code_point_order(spark):
    # made-up words, with accents, digits, emoji separators and upper case
    words = ["zeta", "árbol", "arbol", "Ñandú", "ñu", "a1", "_x", "ab", "ab", "中文", "ça", "zz9"]
    docs = [(i, " ".join(random.Random(i).sample(words, 5)) + " 🙂") for i in range(40)]
    df = spark.createDataFrame(docs, "id long, text string")
    vocab = vocabulary(df, "id", "text").orderBy("term_index").collect()
    terms = sorted({w for _, t in docs for w in t.lower().split() if len(w) >= 2 and w != "🙂"})
    assert [r.term for r in vocab] == terms
    assert [r.term_index for r in vocab] == list(range(len(terms)))
    for r in vocab:
        assert r.documents == sum(1 for _, t in docs if r.term in t.lower().split())


def test_global_positions_match_sort(spark):
    rng = random.Random(3)
    vals = ["".join(rng.choice("abcñé") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v string").repartition(5)
    got = global_positions(df, ["v", "id"], out="pos")
    expect = {i: p + 1 for p, (v, i) in enumerate(sorted((v, i) for i, v in enumerate(vals)))}
    assert {r.id: r.pos for r in got.collect()} == expect


def test_terms_with_a_common_start_spread_over_parts(spark):
    terms = spark.range(4000).selectExpr("concat('claim', lpad(cast(id as string), 6, '0')) as term")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        sizes = [r["count"] for r in range_parts(terms, ["term"]).groupBy("_part").count().collect()]
        positions = global_positions(terms, ["term"]).where("position != cast(substr(term, 6) as long) + 1")
        assert positions.count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert len(sizes) == 4 and max(sizes) < 2000


def test_month_ordinal(spark):
    df = spark.createDataFrame([(" enero ",), ("DICIEMBRE",), ("Mayo",), ("Mayoo",), (None,)], "m string")
    assert [r[0] for r in df.select(month_ordinal("m")).collect()] == [1, 12, 5, None, None]


@pytest.mark.parametrize("bins", [3, 10])
def test_equal_count_bins_match_sorted_positions(spark, bins):
    # A third of the rows share one value, so that tie straddles bin edges.
    rng = np.random.default_rng(5)
    n = 301
    vals = [0.25] * (n // 3) + rng.integers(0, 40, size=n - n // 3).astype(float).tolist()
    ids = rng.permutation(10 * n)[:n].tolist()
    rows = [(int(i), float(v)) for i, v in zip(ids, vals)]
    df = spark.createDataFrame(rows, "id long, v double")
    got = {r.id: r.bin for r in equal_count_bins(df, "v", "id", bins).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    want = {r[0]: (bins * pos) // n + 1 for pos, r in enumerate(ordered)}
    assert got == want


def test_equal_count_bins_fewer_rows_than_bins(spark):
    df = spark.createDataFrame([(1, 0.5), (2, 0.5), (3, 0.1)], "id long, v double")
    got = {r.id: r.bin for r in equal_count_bins(df, "v", "id", 10).collect()}
    assert got == {3: 1, 1: 4, 2: 7}
