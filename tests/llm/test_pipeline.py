"""The whole pipeline on a few texts made up here."""

import os

from tokenizers import Tokenizer

import corpus_pipeline
from datataller.llm import queries
from tests.llm.test_operators import SCHEMA, made_up_text


def test_pipeline_keeps_good_documents_and_packs_their_tokens(spark, scratch):
    good = [made_up_text(seed, 200) for seed in range(60)]
    item = made_up_text(1000, 20)
    number = "+1 415 555 2671"  # made up
    texts = [*good,
             good[3],  # a copy
             "short text",  # poor quality
             f"{made_up_text(2000, 150)} {item} {made_up_text(2001, 150)}",  # quotes the benchmark
             f"{made_up_text(2002, 150)} call {number} {made_up_text(2003, 150)}",
             None, ""]
    rows = [(i, text, "aa", "s", None) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, scratch).collect()
    kept = {piece.doc_id for piece in pieces}
    assert len(kept & {3, 60}) == 1 and not kept & {61, 62, 64, 65} and 63 in kept
    assert len(kept & set(range(60))) >= 58

    tokenizer, ids = Tokenizer.from_file(queries.tokenizer_path()), {}
    for piece in sorted(pieces, key=lambda piece: (piece.doc_id, piece.start)):
        assert piece.start == len(ids.setdefault(piece.doc_id, []))
        ids[piece.doc_id] += piece.ids
    for doc_id, found in ids.items():
        assert found[-1] == 0
        if doc_id == 63:
            text = tokenizer.decode(found[:-1])
            assert number not in text and text.startswith(made_up_text(2002, 150)) and len(text) == len(texts[63])
        else:
            assert found[:-1] == tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
    sequences = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(length for _, length in parts) <= 1024
