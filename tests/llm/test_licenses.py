"""Licence notices against a plain Python matcher of the same rules."""

import random
import re

from pricemill.llm.licenses import PHRASES, document_licenses, find_licenses, signature_rules

from .rows import ODD_TEXTS, documents, prose

NOTICES = [
    "Licensed under the Apache License, Version 2.0.",
    "This work is licensed under the GNU General Public License, version 3.",
    "Licensed under CC BY-NC 4.0.",
    "Released under the MIT License.",
    "SPDX-License-Identifier: BSD-3-Clause",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "GPLv3 or the Mozilla Public Licence 2.0",
    "Neither the name of the copyright holder nor the names of its contributors may be used",
    "cc by cc by apache license apache license",
    "mit licenses, the city of Apache, a licensed driver",
]


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def by_hand(words, rules, patterns):
    """Every rule at every place; then the longest at a place, and no match within an earlier one."""
    best = []
    for at in range(len(words)):
        said = " ".join(words[at : at + 40]) + " "
        found = [(-len(m[0].split(" ")), k) for k, r in enumerate(patterns) if (m := r.match(said))]
        if found:
            length, rank = min(found)
            best.append((at, at - length - 1, rules[rank].label, rules[rank].score, False))
    kept = [b for b in best if not any(a[0] < b[0] and a[1] >= b[1] for a in best)]
    phrases = [
        (at, at + len(p.split()) - 1, label, 0.5, True)
        for p, label in PHRASES.items()
        for at in range(len(words))
        if words[at : at + len(p.split())] == p.split()
    ]
    return sorted(kept + phrases)


def test_matches_equal_the_plain_matcher(spark):
    pick, rules = random.Random(1), signature_rules()
    patterns = [re.compile(f"(?:{r.pattern})(?= )") for r in rules]
    texts = [t for t in ODD_TEXTS if len(t or "") < 1000] + NOTICES
    for i in range(25):
        notices = pick.sample(NOTICES, 3)
        texts.append(f"{prose(i, 12)}\n{notices[0]} {notices[1]}\n{prose(99 + i, 9)} {notices[2].upper()}")
    for r in find_licenses(documents(spark, texts)).collect():
        words = words_of(texts[r.doc_id])
        assert r.n_words == len(words) and r.kept == "x"
        assert [tuple(x) for x in r.licenses] == by_hand(words, rules, patterns), texts[r.doc_id]


def test_notices_get_the_expected_labels(spark, scratch):
    docs = documents(spark, [*NOTICES, None, "x " * 30_000 + "mit license " * 20_000]).select("doc_id", "text")
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in document_licenses(spark, scratch).collect()}
    assert [rows[i].labels for i in range(8)] == [
        "apache,apache-2.0", "gpl,gpl-3", "cc-by,cc-by-nc-4.0", "mit", "bsd-3-clause", "mit", "gpl-3,mpl-2.0", "bsd-3-clause",
    ]
    assert rows[0].base_labels == "apache" and rows[0].score == 0.9 and rows[0].first_word == 3
    assert (rows[8].n_base, rows[8].first_word, rows[8].last_word) == (4, 0, 6)
    for i in (9, 10):
        assert (rows[i].n_base, rows[i].first_word, rows[i].labels, rows[i].score) == (0, None, "", 0.0)
    assert (rows[11].n_base, rows[11].first_word, rows[11].last_word) == (20_000, 30_000, 69_998)


def test_an_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "mit license", "x")], "doc_id long, text string, licenses string")
    assert find_licenses(docs).first().licenses[0].label == "mit"
    assert find_licenses(docs.limit(0)).count() == 0
