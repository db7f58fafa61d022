"""Preparation of language-model training data.

Operators on a table of documents (``doc_id``, ``text`` and further columns):
quality rules, near-duplicate and repeated-passage removal, benchmark
decontamination, pseudonyms for personal data, language identification,
licence recognition, quality scores, sequence packing and sharding.  Each
module holds one operator with its own interface; ``queries`` applies them to
a folder of Parquet tables.
"""
