"""Token alignment against brute force over the bytes, on texts made up here."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from datataller.llm import alignment

from .test_operators import documents, made_up_text

TEXTS = [None, "", " ", "  a  b  ", "word", "word", "end ", "x\n\n y\tz ", "emoji 😀 ñ   x", "<|endoftext|> </s> <0x41>",
         "a▁b", "naïve “quotes” don't 12345", "日本語の文章 です", "z" * 900, " " * 700, made_up_text(1), made_up_text(2, 2500),
         "one two\n" * 300 + "q" * 500 + " end"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def tokens_by_hand(files, text):
    """Ids and byte ranges of both sides, or nothing where one cannot spell the text."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    shown = [b for b in range(256) if chr(b).isprintable() and chr(b) != " " and b != 173]
    byte_of = {chr(b): b for b in shown} | {
        chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
    a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
          else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
    sides = []
    for side in (a, b):
        if b"".join(spelled for _, spelled in side) != b" " + text.encode():
            return [], []
        at, ranges = 0, []
        for token, spelled in side:
            ranges.append((token, at, at := at + len(spelled)))
        sides.append(ranges)
    return sides


@pytest.mark.parametrize("range_bytes", [1 << 16, 300])
def test_alignment_equals_brute_force(spark, files, monkeypatch, range_bytes):
    docs = documents(spark, TEXTS).withColumn("links", F.lit("own")).withColumn("part", F.lit(1))
    found = alignment.token_groups(docs, alignment.read_tokenizers(*files), range_bytes).collect()
    assert len(found) == len(TEXTS)
    pairs, expected = Counter(), {}
    for i, text in enumerate(TEXTS):
        a, b = tokens_by_hand(files, text) if text else ([], [])
        ends = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = ["|".join(",".join(str(t) for t, _, e in side if start < e <= end) for side in (a, b))
                  for start, end in zip([0, *ends], ends)]
        links = Counter((s, t) for s, s0, s1 in a for t, t0, t1 in b if s0 < t1 and t0 < s1)
        pairs += links
        expected[i] = (len(a), len(b), len(groups), ";".join(groups), links)
    for row in found:
        assert (row.n_a, row.n_b, row.n_groups, row.groups,
                {(l.a, l.b): l.times for l in row.links}) == expected[row.doc_id], row.doc_id

    highest = {b: max(n for (_, other), n in pairs.items() if other == b) for _, b in pairs}
    for frequent in (alignment.FREQUENT, 50):
        monkeypatch.setattr(alignment, "FREQUENT", frequent)
        counted = alignment.with_link_counts(
            spark.createDataFrame(found, "doc_id long, n_a long, n_b long, n_groups long, groups string, "
                                         "links array<struct<a int, b int, times int>>"))
        assert {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in counted.collect()} == {
            i: (sum(links.values()), sum(n for p, n in links.items() if pairs[p] == highest[p[1]]),
                sum(n * pairs[p] for p, n in links.items())) for i, (*_, links) in expected.items()}


def test_ranges_of_a_text_without_spaces_are_not_repeated():
    text = "word " * 100 + "x" * 5000 + " word" * 100
    ranges = alignment.cut_ranges(text, 300)
    assert [low for _, low, _, _ in ranges[1:]] == [high for _, _, high, _ in ranges[:-1]]
    assert sum(len(piece) for *_, piece in ranges) < 1.3 * len(text)


def test_empty_table(spark, files):
    docs = documents(spark, []).where("doc_id is null")
    found = alignment.token_groups(docs, alignment.read_tokenizers(*files))
    assert alignment.with_link_counts(found).collect() == []
