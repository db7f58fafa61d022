"""Licence recognition by sentence rules.

Normalised sentences that licences and licence notices are made of have
identifiers; a rule is an ordered sequence of identifiers that names a
licence.  A document carries a licence where its own identifiers contain the
rule's sequence in order.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sentence identifiers and normalised sentences (lower case, runs of other
# characters than letters, digits and dots as one space).
SENTENCES = {
    "mit-title": ["mit license", "the mit license", "the mit license mit"],
    "mit-notice": ["released under the mit license", "licensed under the mit license",
                   "this project is licensed under the mit license", "spdx license identifier mit"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction including "
                  "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                  "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                  "the following conditions"],
    "mit-condition": ["the above copyright notice and this permission notice shall be included in all copies or "
                      "substantial portions of the software"],
    "isc-grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee "
                  "is hereby granted provided that the above copyright notice and this permission notice appear in "
                  "all copies"],
    "apache2-notice": ["licensed under the apache license version 2.0", "released under the apache license version 2.0",
                       "licensed under the apache license version 2.0 the license",
                       "spdx license identifier apache 2.0"],
    "apache2-use": ["you may not use this file except in compliance with the license"],
    "apache-title": ["apache license"],
    "apache2-version": ["version 2.0 january 2004"],
    "gpl3-notice": ["this work is licensed under the gnu general public license version 3",
                    "licensed under the gnu general public license version 3",
                    "released under the gnu general public license version 3",
                    "spdx license identifier gpl 3.0 only"],
    "gpl-title": ["gnu general public license"],
    "gpl2-version": ["version 2 june 1991"],
    "gpl3-version": ["version 3 29 june 2007"],
    "gpl2-later": ["this program is free software you can redistribute it and or modify it under the terms of the gnu "
                   "general public license as published by the free software foundation either version 2 of the "
                   "license or at your option any later version"],
    "gpl3-later": ["this program is free software you can redistribute it and or modify it under the terms of the gnu "
                   "general public license as published by the free software foundation either version 3 of the "
                   "license or at your option any later version"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and "
                   "the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions "
                   "and the following disclaimer in the documentation and or other materials provided with the "
                   "distribution"],
    "bsd-endorse": ["neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                    "or promote products derived from this software without specific prior written permission"],
    "mpl2-notice": ["this source code form is subject to the terms of the mozilla public license v. 2.0",
                    "spdx license identifier mpl 2.0"],
    "cc-by-nc4-notice": ["licensed under cc by nc 4.0", "released under cc by nc 4.0", "this work is licensed under cc by nc 4.0",
                         "this work is licensed under a creative commons attribution noncommercial 4.0 international "
                         "license"],
    "cc-by4-notice": ["licensed under cc by 4.0", "released under cc by 4.0", "this work is licensed under cc by 4.0",
                      "this work is licensed under a creative commons attribution 4.0 international license"],
    "cc-by-sa4-notice": ["licensed under cc by sa 4.0", "released under cc by sa 4.0", "this work is licensed under cc by sa 4.0",
                         "this work is licensed under a creative commons attribution sharealike 4.0 international "
                         "license"],
    "cc0-notice": ["released under cc0 1.0", "licensed under cc0 1.0", "spdx license identifier cc0 1.0"],
}

# The GNU licences share their wording: name, version and the SPDX stem of each.
GNU = {"gpl2": ("general", "2", "GPL-2.0"), "gpl3": ("general", "3", "GPL-3.0"),
       "lgpl21": ("lesser general", "2.1", "LGPL-2.1"), "lgpl3": ("lesser general", "3", "LGPL-3.0"),
       "agpl3": ("affero general", "3", "AGPL-3.0")}
for _key, (_name, _version, _spdx) in GNU.items():
    _licence, _stem = f"gnu {_name} public license", _spdx.lower().replace("-", " ")
    _terms = f"you can redistribute it and or modify it under the terms of the {_licence} as published by the free software foundation"
    _later = f"either version {_version} of the license or at your option any later version"
    SENTENCES.setdefault(f"{_key}-notice", []).extend(
        text for text in (*(f"{start}licensed under the {_licence} version {_version}" for start in ("", "this work is ")),
                          f"released under the {_licence} version {_version}", f"spdx license identifier {_stem} only")
        if text not in SENTENCES[f"{_key}-notice"])
    SENTENCES.setdefault(f"{_key}-later", []).extend([f"{_terms} {_later}", f"spdx license identifier {_stem} or later"])
    SENTENCES[f"{_name.split()[0]}-terms"] = [_terms]
    SENTENCES[f"version-{_version}-later"] = [_later]
SENTENCES |= {"lgpl-title": ["gnu lesser general public license"], "lgpl21-version": ["version 2.1 february 1999"],
              "agpl-title": ["gnu affero general public license"], "agpl3-version": ["version 3 19 november 2007"]}

# Ordered identifier sequences and the licence they name (SPDX identifiers).
RULES = [
    ("MIT", ["mit-notice"]), ("MIT", ["mit-grant", "mit-condition"]), ("MIT", ["mit-title", "mit-grant"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache2-notice"]), ("Apache-2.0", ["apache-title", "apache2-version"]),
    ("GPL-3.0-only", ["gpl-title", "gpl3-version"]),
    ("GPL-2.0-only", ["gpl-title", "gpl2-version"]),
    ("LGPL-2.1-only", ["lgpl-title", "lgpl21-version"]), ("LGPL-3.0-only", ["lgpl-title", "gpl3-version"]),
    ("AGPL-3.0-only", ["agpl-title", "agpl3-version"]),
    *((f"{spdx}-only", [f"{key}-notice"]) for key, (_, _, spdx) in GNU.items()),
    *((f"{spdx}-or-later", [f"{key}-later"]) for key, (_, _, spdx) in GNU.items()),
    *((f"{spdx}-or-later", [f"{name.split()[0]}-terms", f"version-{version}-later"]) for name, version, spdx in GNU.values()),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc4-notice"]), ("CC-BY-4.0", ["cc-by4-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa4-notice"]), ("CC0-1.0", ["cc0-notice"]),
]
# A longer licence that contains a shorter one replaces it.
CONTAINS = {"BSD-3-Clause": "BSD-2-Clause"}

# Sentences end at closing punctuation before white space, or at an empty line;
# a notice may also stand on a line of its own.  "v." and the tag before an SPDX
# identifier end no sentence.
_STOP = r"(?i)(?<!spdx-license-identifier)(?<!\bv)[.!?;:]+(?=\s|$)"
SENTENCE_BREAK = _STOP + r"|\n[^\p{L}\p{N}\n]*\n"  # a line of comment marks counts as empty
LINE_BREAK = _STOP + r"|\n"


# Who must not be named in endorsements differs from text to text.
HOLDER = r"^(neither the name of ).{1,200}?( nor the names of )"


def telling_words(sentences: dict[str, list[str]]) -> list[str]:
    """A few words such that every sentence holds at least one of them."""
    left = [set(re.findall(r"[a-z0-9]{3,}", text)) for texts in sentences.values() for text in texts]
    chosen = []
    while left := [words for words in left if words and not words & set(chosen)]:
        counts = Counter(word for words in left for word in words)
        chosen.append(max(counts, key=lambda word: (counts[word], len(word), word)))
    return chosen


def licence_sentences(docs: DataFrame, sentences: dict[str, list[str]]) -> DataFrame:
    """``doc_id``, ``by_line``, ``position`` and ``sentence_id`` of every known sentence.

    Each text is split twice, with and without breaks at line ends, so that a
    notice is found below a line without a full stop and a licence text however
    its lines are wrapped.
    """
    known = docs.sparkSession.createDataFrame(
        [(text, key) for key, texts in sentences.items() for text in texts], "sentence string, sentence_id string")
    telling = "|".join(telling_words(sentences))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.lower("text").rlike(telling))
    parts = None
    for by_line, pattern in ((False, SENTENCE_BREAK), (True, LINE_BREAK)):
        split = rows.select("doc_id", F.lit(by_line).alias("by_line"),
                            F.posexplode(F.split("text", pattern)).alias("position", "part"))
        parts = split if parts is None else parts.union(split)
    parts = parts.withColumn("part", F.lower("part")).where(F.col("part").rlike(telling))
    sentence = F.trim(F.regexp_replace("part", r"[^\p{L}\p{N}.]+", " "))
    sentence = F.regexp_replace(F.regexp_replace(sentence, r"[. ]+$", ""), HOLDER, "$1the copyright holder$2")
    return (parts.withColumn("sentence", sentence)
            .join(F.broadcast(known), "sentence").select("doc_id", "by_line", "position", "sentence_id"))


def recognise_licences(docs: DataFrame, sentences: dict[str, list[str]] = SENTENCES,
                       rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """``doc_id``, ``licence`` and ``sentence_ids`` (the known sentences found,
    in order), one row per document and licence.

    A rule holds where its identifiers occur in order, others between them
    allowed.  Only documents with known sentences are shuffled.  Null and empty
    texts carry no licence, rows that repeat a ``doc_id`` count as one document,
    and other columns are ignored.
    """
    found = licence_sentences(docs, sentences)
    ordered = F.transform(F.array_sort(F.collect_set(F.struct("position", "sentence_id"))), lambda s: s["sentence_id"])
    found = found.groupBy("doc_id", "by_line").agg(ordered.alias("sentence_ids"))
    joined = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))
    matches = F.array(*(F.when(joined.rlike(".*".join(f" {re.escape(key)} " for key in keys)), F.lit(licence))
                        for licence, keys in rules))
    found = found.withColumn("licences", F.array_distinct(F.array_compact(matches)))
    for longer, shorter in CONTAINS.items():
        found = found.withColumn("licences", F.when(F.array_contains("licences", longer),
                                                    F.array_remove("licences", shorter)).otherwise(F.col("licences")))
    return (found.select("doc_id", "sentence_ids", F.explode("licences").alias("licence"))
            .groupBy("doc_id", "licence").agg(F.max("sentence_ids").alias("sentence_ids")))
