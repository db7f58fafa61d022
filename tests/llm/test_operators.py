"""Operators against brute force, exact round trips and held-out accuracy, on small rows made up here."""

import os
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from datataller.llm import (components, decontamination, language, licenses, packing, pseudonyms, quality_classifier,
                            quality_rules, repeats, sharding, simhash)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"aa": "ka to mi re su lo ne".split(), "bb": "zir qua vex oth ump ild gro".split()}


def made_up_text(seed, words=120, lang="aa"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, **extra):
    rows = [(i, t, "aa", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


# Null, empty, blank, a single word, repeated rows and one long text.
ODD = [None, "", " \n\t ", "word", "word", "emoji 😀 ñ   x", made_up_text(1), made_up_text(1),
       made_up_text(2, 30_000)]


def fingerprint_by_hand(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return 0
    width = min(width, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + width]).encode(), 42) for i in range(len(words) - width + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    texts = ODD + [made_up_text(s) for s in range(3, 20)]
    texts += [t.replace(t.split()[50], "changed", 1) for t in texts[6:16]]  # near copies
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [fingerprint_by_hand(t) for t in texts]
    assert [int(found[i].fingerprint, 16) for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2) for a in prints]
    assert [found[i].component_id for i in range(len(texts))] == group


@pytest.mark.parametrize("crowded", [256, 3])
def test_fingerprint_links_connect_all_close_pairs(spark, crowded):
    rng = random.Random(5)
    values = set()
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(12):
            values.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), crowded)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    group = {v: v for v in signed}
    for _ in signed:
        group = {a: min(group[b] for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2) for a in signed}
    assert {v: found.get(v, v) for v in signed} == group


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ODD)
    kept = sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == [0, 3, 5, 6, 8]
    assert simhash.drop_near_duplicates(docs.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_benchmark_passages_are_found_with_replaced_words(spark):
    items = [made_up_text(s, 30) for s in (100, 101, 102)]
    words = items[1].split()
    words[9] = words[20] = "replaced"
    texts = [*ODD, made_up_text(50) + " " + items[0].upper() + ". " + made_up_text(51),
             made_up_text(52) + "\n" + " ".join(words), " ".join(items[2].split()[:8])]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate([*items, None, ""])], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): (r.start, r.length, r.same)
             for r in decontamination.benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(9, 0): (120, 30, 30), (10, 1): (120, 30, 28)}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [*range(9), 11]
    assert decontamination.benchmark_overlaps(docs, benchmark.where("false")).count() == 0


def longest_overlap_by_hand(text, item):
    """Length and equal words of the longest stretch of 13 words or the whole item, 80% of them equal."""
    a, b, best = text.split(), item.split(), (0, 0)
    for shift in range(-len(b), len(a)):
        same = [a[k + shift] == b[k] for k in range(max(0, -shift), min(len(b), len(a) - shift))]
        for start in range(len(same)):
            for end in range(start + min(13, len(b)), len(same) + 1):
                if 5 * sum(same[start:end]) >= 4 * (end - start):
                    best = max(best, (end - start, sum(same[start:end])))
    return best


def test_short_overlaps_equal_brute_force(spark):
    rng = random.Random(6)
    items = [made_up_text(200 + n, n) for n in (7, 10, 13, 16, 20, 30)]
    texts = []
    for number, item in enumerate(items):
        count = len(item.split())
        edges = [[1, count - 2], [0, count - 1], [2, 3], [3, count - 4]]
        for places in edges + [rng.sample(range(count), rng.randint(1, count // 5 + 1)) for _ in range(8)]:
            words = item.split()
            for place in places:
                words[place] = "replaced"
            texts.append(" ".join([made_up_text(300 + len(texts), 6), *words, made_up_text(400 + len(texts), 6)]))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.length, r.same)
             for r in decontamination.benchmark_overlaps(documents(spark, texts), benchmark).collect()}
    expected = {(i, j): longest_overlap_by_hand(text, item) for i, text in enumerate(texts) for j, item in enumerate(items)}
    assert found == {pair: overlap for pair, overlap in expected.items() if overlap[0]}


def test_overlaps_with_texts_of_one_repeated_word(spark):
    benchmark = spark.createDataFrame([(0, "0 " * 14), (1, "0 0 1 " * 5)], "item_id long, text string")
    texts = ["0 " * 100_000, "0 1 0 " * 40, "0 " * 6 + "1 " + "0 " * 9]
    found = {(r.doc_id, r.item_id): (r.length, r.same)
             for r in decontamination.benchmark_overlaps(documents(spark, texts), benchmark).collect()}
    expected = {(i, j): longest_overlap_by_hand(text, item)
                for i, text in enumerate([texts[0][:200], *texts[1:]]) for j, item in enumerate(["0 " * 14, "0 0 1 " * 5])}
    assert found == {pair: overlap for pair, overlap in expected.items() if overlap[0]}


def test_punctuation_is_no_part_of_a_word(spark):
    words = made_up_text(7, 15).split()
    benchmark = spark.createDataFrame([(0, " ".join(words))], "item_id long, text string")
    quoted = "\u2014".join(f"\u201c{word}\u201d" for word in words)
    found = decontamination.benchmark_overlaps(documents(spark, [quoted]), benchmark).collect()
    assert [tuple(r) for r in found] == [(0, 0, 0, 15, 15)]


def test_quality_counts_equal_brute_force(spark):
    texts = [*ODD, "a b c a b c a b c", "x\nx\n\nx |y\n# $", "one two three four " * 30, "   lead and trail  "]
    found = {r.doc_id: r for r in quality_rules.judge_quality(documents(spark, texts)).collect()}
    for i, text in enumerate(text or "" for text in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered)), text[:50]
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert row.kept == (not row.base_failed)


def test_outliers_are_rejected_by_group(spark):
    texts = [made_up_text(s) for s in range(60)]
    texts += [" ".join(w + "$#&" for w in t.split()) for t in texts[:20]]  # junk, a quarter of the group
    kept = sorted(r.doc_id for r in quality_rules.drop_low_quality(documents(spark, texts)).collect())
    assert kept == list(range(60))


def test_each_statistic_can_reject_a_document(spark):
    words = made_up_text(700).split()
    lines = [" ".join(words[k:k + 3]) for k in range(0, 120, 3)]
    odd = [" ".join(w + "kane" for w in words), " ".join(w + "#" * (k % 5 == 0) for k, w in enumerate(words)),
           " ".join(words[:95] + words[:25]), "\nsame\n".join(lines)]
    texts = [made_up_text(s) for s in range(60)] + odd
    found = {r.doc_id: r for r in quality_rules.judge_quality(documents(spark, texts)).collect()}
    assert not any(found[i].base_failed for i in range(64))
    assert [i for i in range(64) if found[i].kept] == list(range(60))


# Numbers, addresses and secrets below are made up for the test.
PRIVATE = ["card 4111111111111111 or 4111 1111 1111 1111", "not a card 4111111111111112", "ip 42.144.35.254.", "no ip 999.1.1.1",
           "born 1987-02-28, that is 28.02.1987", "never 31/02/1999", "DE89 3704 0044 0532 0130 00 is an account",
           "call +1 (988) 555-2485", "write to jane.roe@mail.example.org", "password=hunter2hunter2", None, "", "plain\ntext"]


def test_pseudonyms_keep_formats_and_links(spark):
    docs = documents(spark, PRIVATE).withColumnRenamed("source", "value")
    found = [r.text for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    shape = [t and re.sub("[0-9]", "9", t) for t in found]
    expected = [t and re.sub("[0-9]", "9", t) for t in PRIVATE]
    assert [s for i, s in enumerate(shape) if i not in (2, 8, 9)] == [s for i, s in enumerate(expected) if i not in (2, 8, 9)]
    assert [found[i] for i in (1, 3, 5, 10, 11, 12)] == [PRIVATE[i] for i in (1, 3, 5, 10, 11, 12)]
    assert all(found[i] != PRIVATE[i] for i in (0, 2, 4, 6, 7, 8, 9))
    card, spaced = re.findall(r"[0-9][0-9 ]{14,}[0-9]", found[0])
    assert card == spaced.replace(" ", "")
    assert sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(card)) % 10 == 0
    iso, (day, month, year) = re.search(r"[0-9]{4}-[0-9-]{5}", found[4])[0], re.search(r"(\d\d)\.(\d\d)\.(\d{4})", found[4]).groups()
    assert iso == f"{year}-{month}-{day}"
    code = found[6].split(" is")[0].replace(" ", "")
    assert int(code[4:] + "1314" + code[2:4]) % 97 == 1


# All of them are made up for the test or taken from format descriptions.
NUMBERS = ["+14155552671", "+1 415 555 2671", "06 12 34 56 78", "06.12.34.56.78", "0612345678", "+33 6 12 34 56 78",
           "+41 44 123 45 67", "(415)555-2671", "GB82 WEST 1234 5698 7654 32", "NL91ABNA0417164300",
           "IT60 X054 2811 1010 0000 0123 456", "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947"]


def test_common_number_formats_get_pseudonyms(spark):
    beside = ["555-123-4567 555-987-6543", "555-123-4567 221", "4111 1111 1111 1111 123", "06 12 34 56 78 555-987-6543"]
    texts = [f"at {n} THIS" for n in NUMBERS] + beside + ["555-123-4567", "555-987-6543"]
    found = [r.text for r in pseudonyms.pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    assert [re.sub("[0-9]", "9", t) for t in found] == [re.sub("[0-9]", "9", t) for t in texts]
    for old, new in zip(texts[:len(NUMBERS)], found):
        assert sum(a != b for a, b in zip(old, new)) >= 5, (old, new)
    assert re.sub("[^0-9]", "", found[0]) == re.sub("[^0-9]", "", found[1])
    for code in (t[3:-5].replace(" ", "") for t in found[8:13]):
        assert int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1
    two, house, card, mixed, first, second = found[len(NUMBERS):]
    assert two == f"{first} {second}" and house == f"{first} 221" and mixed.endswith(second)
    assert card.endswith(" 123") and not card.startswith("4111 1111")


def test_ordinary_numbers_stay(spark):
    texts = ["x = 12.345678", "lat 48.8566140", "12.345.678 Euro", "12 345 678 people", "from 1990 2000 2010",
             "isbn 978-3-16-148410-0", "isbn 9780306406157", "1990 2000 2010 2024", "1990 2000 2010 2020 2025", "0.0612345678",
             "3,141592653", "2024-2025", "100 200 3000", "v 10.15.7", "1 000 000 000"]
    found = [r.text for r in pseudonyms.pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    assert found == texts


def test_digit_permutation_is_one_to_one(spark):
    rows = spark.range(1000).selectExpr("lpad(cast(id as string), 3, '0') as digits")
    found = rows.select(pseudonyms.permute_digits(rows["digits"], "key", "x").alias("d")).collect()
    assert {r.d for r in found} == {f"{i:03}" for i in range(1000)}
    numbers = spark.range(900).select(pseudonyms.permute(F.col("id"), 30, "key", "x").alias("n")).collect()
    assert {r.n for r in numbers} == set(range(900))


def test_languages_and_their_spans(spark):
    rows = [(i, made_up_text(i, 40, lang), lang, "s", 1) for i in range(30) for lang in ("aa", "bb")]
    model = language.learn_languages(spark.createDataFrame(rows, SCHEMA))
    first, second = made_up_text(900, 20, "aa"), made_up_text(901, 25, "bb")
    texts = [first, second, f"{first} {second}", None, "", "12 !", first.split()[0], "\U0001E900\U0001E901 \U00020000"]
    found = {r.doc_id: r for r in language.identify_languages(documents(spark, texts), model).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["aa", "bb", found[2].lang_pred, "und", "und", "und", "aa"]
    assert [tuple(s) for s in found[2].spans] == [(0, len(first), "aa"), (len(first) + 1, len(texts[2]), "bb")]
    assert found[0].score == 1 and found[3].score == 0
    assert found[7].lang_pred in ("aa", "bb")  # letters beyond U+FFFF
    nothing = language.learn_languages(spark.createDataFrame([], SCHEMA))
    assert {r.lang_pred for r in language.identify_languages(documents(spark, texts), nothing).collect()} == {"und"}


def test_decoding_equals_trying_all_labellings():
    import itertools

    import numpy as np
    scores = np.random.default_rng(3).normal(size=(11, 3)).astype(np.float32) * 3
    offsets = np.array([0, 5, 5, 11])
    labels = language.decode(scores, offsets, penalty=2.0)

    def value(path, part):
        return sum(part[i][p] for i, p in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))

    for start, end in ((0, 5), (5, 11)):
        best = max(itertools.product(range(3), repeat=end - start), key=lambda path: value(path, scores[start:end]))
        assert tuple(labels[start:end]) == best


def test_stages_judge_rows_and_not_ids(spark):
    good = [made_up_text(s) for s in range(500, 506)]
    rows = [(1, good[0]), (None, good[0]), (None, good[1]), (None, good[2]), (None, good[2]), (1, good[3]), (2, good[4]),
            (2, good[4]), (None, "too short"), (2, "short as well")]
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t)) for i, t in rows], SCHEMA)

    def left(found):
        assert found.columns == docs.columns
        return Counter((r.doc_id, r.text) for r in found.collect())

    assert left(simhash.drop_near_duplicates(docs)) == Counter({row for row in rows if row != (None, good[0])})
    assert left(quality_rules.drop_low_quality(docs)) == Counter(rows[:8])
    benchmark = spark.createDataFrame([(1, good[1]), (2, good[3])], "item_id long, text string")
    assert left(decontamination.drop_contaminated(docs, benchmark)) == Counter(r for r in rows if r[1] not in (good[1], good[3]))


def test_quality_scores_on_held_out_texts(spark):
    good = [made_up_text(s, 60) for s in range(80)]
    bad = [" | ".join(t.split()) for t in good]
    docs = documents(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(160) if i % 2] + [(1, None)], "doc_id long, quality int")
    model = quality_classifier.learn_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(docs, model).collect()}
    assert len(scores) == 162 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i < 80) for i in range(0, 160, 2)) >= 78
    unlabelled = quality_classifier.learn_quality(docs, labels.where("false"))
    assert {r.score for r in quality_classifier.score_quality(docs, unlabelled).collect()} == {0.5}


def test_quality_votes_tell_vocabularies_apart(spark):
    import numpy as np
    rng = random.Random(9)
    words = [["".join(rng.choices("abcdefghij", k=6)) for _ in range(150)] for _ in range(2)]
    rows = [(i, " ".join(rng.choices(words[i % 2], k=60)), i % 2) for i in range(240)]
    docs = spark.createDataFrame([(i, text, 1) for i, text, _ in rows], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows[:160]], "doc_id long, quality int")
    model = quality_classifier.learn_quality(docs, labels)
    found = {r.doc_id: r.score for r in quality_classifier.score_quality(docs, model).collect()}
    assert all((found[i] >= 0.5) == label for i, _, label in rows[160:])
    # The same vote, text by text.
    for i, text, _ in rows[160:170]:
        vector = model.project(model.features([text], model.word_weights))[0]
        near = sorted(((float(np.dot(vector, other)), float(label)) for other, label in zip(model.vectors, model.labels)),
                      reverse=True)[:quality_classifier.NEIGHBOURS]
        weights = [max(similarity, 1e-3) ** 4 for similarity, _ in near]
        assert found[i] == pytest.approx(sum(w * label for w, (_, label) in zip(weights, near)) / sum(weights), abs=1e-3)


def test_licences(spark):
    grant, condition = licenses.SENTENCES["mit-grant"][0], licenses.SENTENCES["mit-condition"][0]
    texts = [*ODD, f"MIT License\n\n{grant.capitalize()}:\n\n{condition}.", f"{condition}. {grant}.",
             "Text before.\nLicensed under the Apache License, Version 2.0\nText after", "the mit license is short"]
    found = {(r.doc_id, r.licence) for r in licenses.recognise_licences(documents(spark, texts)).collect()}
    assert found == {(9, "MIT"), (11, "Apache-2.0")}


def test_licences_in_comments_of_code(spark):
    sentences = {key: texts[0].capitalize() for key, texts in licenses.SENTENCES.items()}
    mit = ["Copyright (c) 2020 A. Holder", "", f"{sentences['mit-grant']}:", "", f"{sentences['mit-condition']}."]
    endorse = sentences["bsd-endorse"].replace("the copyright holder", "Example University")
    bsd = ["Copyright 1999", "", *(f"{sentences[key]}." for key in ("bsd-grant", "bsd-source", "bsd-binary")), f"3. {endorse}."]
    apache = ["Copyright 2001", "", "Licensed under the Apache License, Version 2.0 (the \"License\");", "you may not"]

    def wrapped(lines, mark):
        return [f"{mark} {part}".rstrip() for line in lines for part in (re.findall(r".{1,70}(?:\s|$)", line) or [""])]

    texts = [text for lines in (mit, bsd, apache) for text in (
        "\n".join(["/*", *wrapped(lines, " *"), " */", "int x;"]), "\n".join([*wrapped(lines, "//"), "", "int x;"]),
        "\n".join(["#!/bin/sh", *wrapped(lines, "#"), "x=1"]))]
    found = licenses.recognise_licences(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == list(enumerate(
        ["MIT"] * 3 + ["BSD-3-Clause"] * 3 + ["Apache-2.0"] * 3))


def test_licence_notices_in_their_own_punctuation(spark):
    terms = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by\nthe Free Software Foundation"
    later = "either version {} of the License, or (at your option) any later version."
    notices = {f"// SPDX-License-Identifier: {name}\nint x;": name for name in (
        "MIT", "Apache-2.0", "GPL-3.0-only", "MPL-2.0", "CC0-1.0", "GPL-2.0-only", "LGPL-2.1-or-later", "AGPL-3.0-only")}
    notices |= {
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": "MPL-2.0",
        f"This program is free software; {terms.format('General')}; {later.format(2)}": "GPL-2.0-or-later",
        f"This program is free software: {terms.format('General')}, {later.format(3)}": "GPL-3.0-or-later",
        f"This library is free software; {terms.format('Lesser General')}; {later.format(2.1)}": "LGPL-2.1-or-later",
        "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n": "AGPL-3.0-only",
        "Licensed under the GNU General Public License, version 2.": "GPL-2.0-only"}
    found = licenses.recognise_licences(documents(spark, list(notices))).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == list(enumerate(notices.values()))


def test_shards_are_even_and_mostly_stay(spark):
    rows = [(i, "same") for i in range(3000)] + [(7, "same")] * 20 + [(None, None)] * 50
    docs = spark.createDataFrame(rows, "doc_id long, shard string")
    shards = {n: sharding.assign_shards(docs, n).collect() for n in (10, 11)}
    for n, found in shards.items():
        sizes = Counter(r.shard for r in found)
        assert len(found) == len(rows) and len(sizes) == n and max(sizes.values()) - min(sizes.values()) <= 1
        assert {(r.shard, r.slot) for r in found} == {(s, k) for s, size in sizes.items() for k in range(size)}
    before, after = ({r.doc_id: r.shard for r in found} for found in shards.values())
    assert sum(before[i] != after[i] for i in before) < 0.35 * len(before)
    assert sharding.assign_shards(docs.where("false"), 10).count() == 0


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    assert tokenizer.encode("a<|endoftext|>").ids[-1] == 50256
    texts = [*ODD, "a<|endoftext|> is one id", " " * 1_000_000, "x" * 200_000, *(made_up_text(s, 150) + "." for s in range(40))]
    pieces = packing.pack_documents(documents(spark, texts).repartition(3), path, 256).collect()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [k for p in own for k in p.ids] == ids
        assert [p.start for p in own] == [sum(q.length for q in own[:n]) for n in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
        assert all(p.ids_crc32 == zlib.crc32(b"".join(k.to_bytes(4, "little") for k in p.ids)) for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 256


def test_cuts_equal_trying_all(spark):
    import numpy as np
    rng = random.Random(4)
    for _ in range(30):
        places = sorted(rng.sample(range(1, 40), 12)) + [40]
        if max(b - a for a, b in zip([0, *places], places)) > 15:
            continue
        penalties = [float(rng.randint(0, 6)) for _ in places]
        cost = {0: 0.0}
        for place, penalty in zip(places, penalties):
            cost[place] = penalty + min(cost[q] + 15 - (place - q) for q in cost if place - q <= 15)
        cuts = packing.choose_cuts(np.array(places), np.array(penalties), 15)
        at = dict(zip(places, penalties))
        assert sum(at[c] + 15 - (c - b) for b, c in zip([0, *cuts], cuts)) == cost[40]


@pytest.mark.parametrize("apply", [
    lambda docs: quality_rules.judge_quality(docs), lambda docs: simhash.near_duplicates(docs),
    lambda docs: licenses.recognise_licences(docs), lambda docs: pseudonyms.pseudonymise(docs, "key"),
    lambda docs: packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))])
def test_empty_tables_and_clashing_columns(spark, apply):
    docs = documents(spark, ODD).selectExpr("*", "1 as fingerprint", "2 as component_id", "3 as n_words", "4 as words",
                                            "5 as distance", "6 as start", "7 as licence", "8 as part")
    assert apply(docs.where("false")).count() == 0
    assert apply(docs).count() >= 0


def without_repeats_by_hand(texts):
    seen, found = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for start in range(len(raw) - 99):
            if raw[start:start + 100] in seen:
                gone[start:start + 100] = b"x" * 100
            seen.add(raw[start:start + 100])
        found.append((bytes(b for b, x in zip(raw, gone) if not x), sum(map(bool, gone)), len(re.findall(b"x+", gone))))
    return found


@pytest.mark.parametrize("batches", [1, 4])
def test_repeated_passages_equal_brute_force(spark, batches):
    passage, rng = made_up_text(77, 40), random.Random(8)
    texts = [*ODD[:8], "ab" * 300, "a" * 100, "a" * 101, passage]
    for seed in range(20):
        words = made_up_text(seed % 12).split()
        words[rng.randrange(120)] = "changed"
        cut = rng.randrange(len(passage) // 2)
        texts.append(" ".join(words[:60]) + passage[cut:cut + rng.randint(90, 200)] + " ".join(words[60:]))
    index, found, size = repeats.PassageIndex(), {}, -(-len(texts) // batches)
    docs = documents(spark, texts)
    for number in range(batches):
        batch = docs.where(f"doc_id >= {number * size} and doc_id < {(number + 1) * size}")
        found |= {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in index.add(batch).collect()}
    assert [found[i] for i in range(len(texts))] == without_repeats_by_hand(texts)
    assert [size for size, _ in index.levels] == {1: [], 4: [2, 1]}[batches]
    assert repeats.PassageIndex().add(docs.where("false")).count() == 0


def test_repeated_passages_of_a_table_in_batches(spark):
    passage = made_up_text(77, 40)
    texts = [f"{made_up_text(seed % 5, 30)} {passage[seed:seed + 150]} {seed}" for seed in range(12)]
    docs = documents(spark, texts).union(documents(spark, texts[:1]).withColumn("doc_id", F.lit(None).cast("long")))
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs, 3).collect()}
    assert [found[i] for i in [*range(len(texts)), None]] == without_repeats_by_hand([*texts, texts[0]])
    assert repeats.remove_repeats(docs.where("false"), 3).count() == 0


def test_passage_sections_are_computed_once_for_each_batch(spark, monkeypatch):
    computed, compute = [], repeats._sections_of
    monkeypatch.setattr(repeats, "_sections_of", lambda texts: computed.append(texts) or compute(texts))
    texts = [made_up_text(seed % 4, 30) for seed in range(9)]
    found = {r.doc_id: r.n_removed for r in repeats.remove_repeats(documents(spark, texts), 3).collect()}
    assert [found[i] for i in range(9)] == [removed for _, removed, _ in without_repeats_by_hand(texts)]
    assert len(computed) == 3


def test_common_passages_in_small_pieces_and_groups(spark, monkeypatch):
    for name, value in {"PIECE": 60, "GROUP": 64, "COMMON": 2, "SLICE_BYTES": 3000}.items():
        monkeypatch.setattr(repeats, name, value)
    common, rng, texts = made_up_text(77, 12), random.Random(3), []
    for seed in range(60):
        words = made_up_text(seed % 45, 40).split()
        cut = rng.randrange(30)
        texts.append(" ".join(words[:cut]) + common[:rng.randint(50, len(common))] + " ".join(words[cut:]))
    docs = documents(spark, texts)
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs.union(docs), 3).collect()}
    assert [found[i] for i in range(len(texts))] == without_repeats_by_hand(texts)


def test_passage_index_keeps_many_sections_in_a_row(spark):
    index = repeats.PassageIndex()
    docs = documents(spark, [made_up_text(seed, 200) for seed in range(40)]).coalesce(1)
    assert index.add(docs).count() == 40
    assert index.last[1].count() == 1
    index.add(docs.withColumn("doc_id", F.col("doc_id") + 40))
    assert [level.count() for _, level in index.levels] == [1]


def test_later_batches_ignore_a_batch_that_is_not_remembered(spark):
    docs, index = documents(spark, [made_up_text(1, 30)] * 3), repeats.PassageIndex()
    removed = [index.add(docs.where(f"doc_id = {i}"), remember=i > 0).first().n_removed for i in range(3)]
    assert removed == [0, 0, len(made_up_text(1, 30).encode())]
