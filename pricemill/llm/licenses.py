"""Licence notices in documents, found by ordered signature rules.

A rule is a regular expression over words, and names the word it starts with.
:data:`NAMES` and :data:`SENTENCES` hold the expressions; each name also gets a
rule for each of its versions and for each way to apply a licence ("licensed
under NAME"), which makes some hundreds.  The steps are:

1. Each text becomes its words.  Only words that some rule starts with are looked
   at (the keyword filter), together with the few words that follow them.
2. A rule is matched where its first word stands and another word it needs follows.
   Of the rules that match at one place the longest match wins, then the earlier rule.
3. A match that lies within a longer one from an earlier place is dropped.

All of it runs as column expressions on the scanned rows, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Letters, digits and everything beyond ASCII; other marks separate words.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# No expression below covers more words than this.
REACH = 30

# Phrases that are reported wherever they stand, also within a longer match.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, expression for the name, and the versions it is published in.
NAMES = [
    ("agpl", "gnu affero general public licen[cs]e", "1 3"),
    ("agpl", "affero general public licen[cs]e", "1 3"),
    ("agpl", "gnu agpl", "1 3"),
    ("agpl", "agpl", "1 3"),
    ("lgpl", "gnu lesser general public licen[cs]e", "2.1 3"),
    ("lgpl", "gnu library general public licen[cs]e", "2"),
    ("lgpl", "gnu lgpl", "2 2.1 3"),
    ("lgpl", "lgpl", "2 2.1 3"),
    ("gfdl", "gnu free documentation licen[cs]e", "1.1 1.2 1.3"),
    ("gfdl", "gfdl", "1.1 1.2 1.3"),
    ("gpl", "gnu general public licen[cs]e", "1 2 3"),
    ("gpl", "gnu gpl", "1 2 3"),
    ("gpl", "gpl", "1 2 3"),
    ("gpl-2", "gplv2", ""),
    ("gpl-3", "gplv3", ""),
    ("lgpl-3", "lgplv3", ""),
    ("agpl-3", "agplv3", ""),
    ("apache", "apache (?:software )?licen[cs]e", "1.0 1.1 2.0"),
    ("apache", "asl", "1.1 2.0"),
    ("mit", "mit (?:open source )?licen[cs]e", ""),
    ("mit", "expat licen[cs]e", ""),
    ("mit-0", "mit no attribution", ""),
    ("x11", "x11 licen[cs]e", ""),
    ("isc", "isc licen[cs]e", ""),
    ("0bsd", "zero clause bsd(?: licen[cs]e)?", ""),
    ("0bsd", "0bsd(?: licen[cs]e)?", ""),
    ("bsd-2-clause", "(?:simplified|freebsd) bsd licen[cs]e", ""),
    ("bsd-2-clause", "bsd 2 clause(?: licen[cs]e)?", ""),
    ("bsd-2-clause", "2 clause bsd(?: licen[cs]e)?", ""),
    ("bsd-2-clause", "two clause bsd(?: licen[cs]e)?", ""),
    ("bsd-3-clause", "(?:new|modified|revised) bsd licen[cs]e", ""),
    ("bsd-3-clause", "bsd 3 clause(?: licen[cs]e)?", ""),
    ("bsd-3-clause", "3 clause bsd(?: licen[cs]e)?", ""),
    ("bsd-3-clause", "three clause bsd(?: licen[cs]e)?", ""),
    ("bsd-4-clause", "(?:original|old) bsd licen[cs]e", ""),
    ("bsd", "bsd(?: style)? licen[cs]e", ""),
    ("mpl", "mozilla public licen[cs]e", "1.0 1.1 2.0"),
    ("mpl", "mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse public licen[cs]e", "1.0 2.0"),
    ("edl", "eclipse distribution licen[cs]e", "1.0"),
    ("cddl", "common development and distribution licen[cs]e", "1.0 1.1"),
    ("cddl", "cddl", "1.0 1.1"),
    ("cpl", "common public licen[cs]e", "1.0"),
    ("cpal", "common public attribution licen[cs]e", "1.0"),
    ("eupl", "european union public licen[cs]e", "1.0 1.1 1.2"),
    ("eupl", "eupl", "1.0 1.1 1.2"),
    ("osl", "open software licen[cs]e", "1.0 2.0 2.1 3.0"),
    ("afl", "academic free licen[cs]e", "1.1 2.0 2.1 3.0"),
    ("artistic", "(?:perl )?artistic licen[cs]e", "1.0 2.0"),
    ("boost", "boost software licen[cs]e", "1.0"),
    ("zlib", "zlib(?: libpng)? licen[cs]e", ""),
    ("unlicense", "unlicense", ""),
    ("wtfpl", "wtfpl", "2"),
    ("psf", "python software foundation licen[cs]e", "2"),
    ("php", "php licen[cs]e", "3.0 3.01"),
    ("postgresql", "postgresql licen[cs]e", ""),
    ("ncsa", "(?:university of illinois )?ncsa open source licen[cs]e", ""),
    ("ofl", "(?:sil )?open font licen[cs]e", "1.0 1.1"),
    ("ms-pl", "microsoft public licen[cs]e", ""),
    ("ms-rl", "microsoft reciprocal licen[cs]e", ""),
    ("odbl", "open database licen[cs]e", "1.0"),
    ("odc-by", "open data commons attribution licen[cs]e", "1.0"),
    ("pddl", "domain dedication and licen[cs]e", "1.0"),
    ("ogl", "open government licen[cs]e", "1.0 2.0 3.0"),
    ("elastic", "elastic licen[cs]e", "2.0"),
    ("sspl", "server side public licen[cs]e", "1"),
    ("busl", "business source licen[cs]e", "1.1"),
    ("openrail", "creativeml open ?rail(?: m)?", ""),
    ("openrail", "bigscience (?:open ?)?rail(?: m)?", ""),
    ("cc0", "cc0", "1.0"),
    ("cc0", "cc zero", "1.0"),
    ("cc0", "creative commons zero", "1.0"),
    ("cc-by-nc-nd", "cc by nc nd", "2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", "cc by nc sa", "2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "cc by nc", "2.0 2.5 3.0 4.0"),
    ("cc-by-nd", "cc by nd", "2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "cc by sa", "2.0 2.5 3.0 4.0"),
    ("cc-by", "cc by", "2.0 2.5 3.0 4.0"),
    ("cc-by-nc-nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?", "2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", "creative commons attribution non ?commercial share ?alike", "2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "creative commons attribution non ?commercial", "2.0 2.5 3.0 4.0"),
    ("cc-by-nd", "creative commons attribution no ?deriv(?:ative)?s(?: works)?", "2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "creative commons attribution share ?alike", "2.0 2.5 3.0 4.0"),
    ("cc-by", "creative commons attribution", "2.0 2.5 3.0 4.0"),
    ("creative-commons", "creative commons licen[cs]e", ""),
]

# Sentences, addresses and notices that tell a licence without its name.
SENTENCES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "neither the name of(?: the)?(?: [^ ]+){1,8} nor the names of its contributors may be used"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display"),
    ("gpl", "program is free software you can redistribute it and or modify it"),
    ("lgpl", "library is free software you can redistribute it and or modify it"),
    ("unlicense", "unencumbered software released into the public domain"),
    ("public-domain", "(?:released|dedicated|placed) (?:in|into|to) the public domain"),
    ("zlib", "provided as is without any express or implied warranty"),
    ("wtfpl", "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("all-rights-reserved", "rights reserved"),
    ("apache-2.0", "apache org licenses license 2 0"),
    ("gpl", "gnu org licenses gpl"),
    ("lgpl", "gnu org licenses lgpl"),
    ("agpl", "gnu org licenses agpl"),
    ("mit", "opensource org licenses mit"),
    ("mpl-2.0", "mozilla org mpl 2 0"),
    ("cc0", "creativecommons org publicdomain zero"),
    ("cc-by", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons org licenses by sa"),
    ("cc-by-nc", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons org licenses by nd"),
    ("cc-by-nc-sa", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons org licenses by nc nd"),
]

# Words before a name that apply the licence, and how sure each form is.
FORMS = [
    ("spdx license identifier ", 1.0),
    ("under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?", 0.9),
    ("", 0.6),
]
SENTENCE_SCORE, PHRASE_SCORE = 0.8, 0.5
# What may stand between a name and its version, and after it.
_VERSION = "(?: international| unported)?(?: licen[cs]e)?(?: version)?(?: v)? ?v?"
_LATER = "(?: or (?:any |at your option any )?(?:later|newer)(?: version)?)?"


class Rule(NamedTuple):
    label: str
    first: str
    needs: str
    pattern: str
    score: float


def _openings(pattern: str) -> Iterator[tuple[str, str]]:
    """The pattern once for each word that it can start with."""
    group = re.match(r"\(\?:([^()]*)\)(\??)", pattern)
    if not group:
        yield pattern.split(" ")[0].removesuffix("(?:"), pattern
        return
    rest = pattern[group.end() :]
    for choice in group[1].split("|"):
        yield choice.strip().split(" ")[0], choice + rest
    if group[2]:
        yield from _openings(rest)


def _needed(pattern: str) -> str:
    """The longest text after the first word that every match holds, to rule out most places cheaply."""
    must = re.sub(r"\(\?:[^()]*\)(\?|\{[^}]*\})|\[[^]]*\]\+?|[a-z ]\?|\(\?:[^()]*\)", "  ", pattern)
    first, *rest = must.split(" ")
    return max(rest or [first], key=len) or first


def signature_rules() -> list[Rule]:
    """All rules in order of priority."""
    rules = []
    for lead, score in FORMS:
        for label, name, versions in NAMES:
            named = [(f"{label}-{v}", name + _VERSION + v.replace(".", " ") + _LATER) for v in versions.split()]
            named += [(f"{label}-{v}", name + _VERSION + v[:-2] + _LATER) for v in versions.split() if v.endswith(".0")]
            for full, pattern in [*named, (label, name)]:
                for word, opened in _openings(pattern):
                    first = lead.split(" ")[0] or word
                    rules.append(Rule(full, first, _needed(opened) if first == word else word, lead + opened, score))
    for label, pattern in SENTENCES:
        for word, opened in _openings(pattern):
            rules.append(Rule(label, word, _needed(opened), opened, SENTENCE_SCORE))
    return rules


def _literal(rules: list[Rule]) -> Column:
    """The rules by their first word, as one constant."""
    by_first: dict[str, list[str]] = {}
    for rank, rule in enumerate(rules):
        texts = ", ".join(f"r'{x}' AS {name}" for name, x in (
            ("label", rule.label), ("needs", rule.needs), ("pattern", f"^(?:{rule.pattern})(?= )"),
        ))
        by_first.setdefault(rule.first, []).append(f"struct({rank} AS rank, {texts}, {rule.score}D AS score)")
    return F.expr("map(" + ", ".join(f"'{first}', array({', '.join(held)})" for first, held in by_first.items()) + ")")


def _count(words: Column) -> Column:
    return F.size(F.split(words, " "))


def find_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``, an array of what was found in order.

    Each entry has ``first_word`` and ``last_word`` (from 0), the ``label``, a
    ``score`` from 0 to 1 for how surely the licence applies, and ``phrase``, true
    for the places of :data:`PHRASES`.  A null or empty text has no words and an
    empty array.  Repeated rows get the same result.  Other columns pass through
    unless a result has their name.
    """
    rules = signature_rules() if rules is None else rules
    starts = sorted({r.first for r in rules} | {p.split(" ")[0] for p in PHRASES})
    others = [c for c in docs.columns if c not in ("n_words", "licenses")]
    words = F.coalesce(F.regexp_extract_all(F.col("text").cast("string"), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))
    cut = docs.select(*others, words.alias("_words"))

    # Where a rule may start: the place and the next words, A-Z lower-cased.
    places = F.filter(F.sequence(F.lit(1), F.size("_words")), lambda i: F.lower(F.get("_words", i - 1)).isin(starts))
    steps = F.sequence(F.lit(0), F.lit(REACH - 1))

    def next_words(i: Column) -> Column:
        return F.transform(steps, lambda k: F.get("_words", i - 1 + k))

    near = F.transform(
        F.when(F.size("_words") > 0, places).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(
            (i - 1).cast("long").alias("at"),
            F.translate(F.array_join(next_words(i), " "), _UPPER, _UPPER.lower()).alias("said"),
        ),
    )
    held = cut.select(*others, F.size("_words").cast("long").alias("n_words"), near.alias("_near"))

    by_first = _literal(rules)

    def best(place: Column) -> Column:
        said = F.concat(place["said"], F.lit(" "))
        fitting = F.filter(
            F.element_at(by_first, F.substring_index(said, " ", 1)),
            lambda r: F.contains(said, r["needs"]) & F.rlike(said, r["pattern"]),
        )
        matches = F.transform(
            fitting,
            lambda r: F.struct(
                (-_count(F.regexp_substr(said, r["pattern"]))).cast("long").alias("shorter"),
                r["rank"].alias("rank"), r["label"].alias("label"), r["score"].alias("score"),
            ),
        )
        return F.array_min(matches)

    def phrase(place: Column) -> Column:
        found = F.lit(None).cast("string")
        for words_of, label in PHRASES.items():
            found = F.when(F.startswith(F.concat(place["said"], F.lit(" ")), F.lit(words_of + " ")), words_of).otherwise(found)
        return found

    matched = held.select(
        *others,
        "n_words",
        F.filter(
            F.transform("_near", lambda p: F.struct(p["at"].alias("at"), best(p).alias("best"), phrase(p).alias("phrase"))),
            lambda m: m["best"].isNotNull() | m["phrase"].isNotNull(),
        ).alias("_matched"),
    )

    # Matches are at most REACH words long, so only as many places can hold one.
    def outermost(match: Column, i: Column) -> Column:
        end = match["at"] - match["best"]["shorter"]

        def around(k: Column) -> Column:
            before = F.get("_matched", i - 1 - k)
            return F.coalesce(before["at"] - before["best"]["shorter"] >= end, F.lit(False))

        return match["best"].isNotNull() & ~F.exists(steps, around)

    def entry(at: Column, n: Column, label: Column, score: Column, is_phrase: bool) -> Column:
        return F.struct(
            at.alias("first_word"), (at + n - 1).alias("last_word"), label.alias("label"),
            score.alias("score"), F.lit(is_phrase).alias("phrase"),
        )

    labels = F.create_map(*(F.lit(x) for pair in PHRASES.items() for x in pair))
    phrases = F.transform(
        F.filter("_matched", lambda m: m["phrase"].isNotNull()),
        lambda m: entry(m["at"], _count(m["phrase"]), F.element_at(labels, m["phrase"]), F.lit(PHRASE_SCORE), True),
    )
    longest = F.transform(
        F.filter("_matched", outermost),
        lambda m: entry(m["at"], -m["best"]["shorter"], m["best"]["label"], m["best"]["score"], False),
    )
    return matched.select(*others, "n_words", F.array_sort(F.concat(phrases, longest)).alias("licenses"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels, phrase places and a score for each stored document."""
    found = find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    phrases = F.filter("licenses", lambda x: x["phrase"])

    def joined(entries: Column | str) -> Column:
        labels = F.transform(entries, lambda x: x["label"])
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda x: x["first_word"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda x: x["first_word"])).alias("last_word"),
        joined(phrases).alias("base_labels"),
        joined("licenses").alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["score"])), F.lit(0.0)).alias("score"),
    )
