"""Finds license notices and names in texts with ordered signature rules.

Texts are compared by their words: ASCII letters in lower case, digits and
everything beyond ASCII.  A rule is a pattern over words with a literal phrase
that any match contains; patterns run only on texts that hold one of a few words
of which every phrase has one, and there only if the rule's phrase occurs.  A match inside a longer
one of a rule with the same or a higher priority is suppressed, so that "GNU
General Public License, version 3" isn't also reported without its version.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Labels of licenses without versions, and phrases that name them.
PLAIN = {
    "mit": ["mit license", "mit licence", "expat license"],
    "apache": ["apache license"],
    "gpl": ["general public license"],
    "x11": ["x11 license"],
    "isc": ["isc license"],
    "zlib": ["zlib license", "zlib libpng license"],
    "unlicense": ["the unlicense", "released into the public domain by unlicense"],
    "0bsd": ["zero clause bsd license", "0bsd license"],
    "bsd-2-clause": ["bsd 2 clause", "2 clause bsd license", "simplified bsd license"],
    "bsd-3-clause": ["bsd 3 clause", "3 clause bsd license", "new bsd license", "modified bsd license"],
    "bsd-4-clause": ["bsd 4 clause", "4 clause bsd license", "original bsd license"],
    "bsd": ["bsd license", "bsd style license"],
    "boost-1.0": ["boost software license"],
    "postgresql": ["postgresql license"],
    "ncsa": ["university of illinois ncsa open source license", "ncsa open source license"],
    "openssl": ["openssl license"],
    "ruby": ["ruby license"],
    "vim": ["vim license"],
    "beerware": ["beer ware license", "beerware license"],
    "cc0-1.0": ["cc0 1 0", "cc0 public domain dedication", "creative commons zero"],
    "public-domain": ["dedicated to the public domain", "released into the public domain", "placed in the public domain"],
    "odbl-1.0": ["open database license"],
    "proprietary": ["all rights reserved"],
}
#: Labels of licenses with versions: phrases that name them, and their versions.
VERSIONED = {
    "apache": (["apache license", "apache software license", "apache"], ["1.0", "1.1", "2.0"]),
    "gpl": (["general public license", "gpl"], ["1.0", "2.0", "3.0"]),
    "lgpl": (["lesser general public license", "library general public license", "lgpl"], ["2.0", "2.1", "3.0"]),
    "agpl": (["affero general public license", "agpl"], ["1.0", "3.0"]),
    "gfdl": (["free documentation license", "gfdl"], ["1.1", "1.2", "1.3"]),
    "mpl": (["mozilla public license", "mpl"], ["1.0", "1.1", "2.0"]),
    "epl": (["eclipse public license", "epl"], ["1.0", "2.0"]),
    "cddl": (["common development and distribution license", "cddl"], ["1.0", "1.1"]),
    "eupl": (["european union public licence", "eupl"], ["1.0", "1.1", "1.2"]),
    "artistic": (["artistic license"], ["1.0", "2.0"]),
    "osl": (["open software license"], ["1.0", "2.0", "2.1", "3.0"]),
    "afl": (["academic free license"], ["1.1", "1.2", "2.0", "2.1", "3.0"]),
    "ofl": (["sil open font license", "open font license"], ["1.0", "1.1"]),
    "lppl": (["latex project public license", "lppl"], ["1.0", "1.1", "1.2", "1.3"]),
    "cecill": (["cecill free software license", "cecill"], ["1.0", "1.1", "2.0", "2.1"]),
    "zpl": (["zope public license", "zpl"], ["1.1", "2.0", "2.1"]),
    "apsl": (["apple public source license", "apsl"], ["1.0", "1.1", "1.2", "2.0"]),
    "psf": (["python software foundation license", "psf license"], ["2.0"]),
    "php": (["php license"], ["3.0", "3.01"]),
    "wtfpl": (["wtfpl"], ["1.0", "2.0"]),
}
#: Terms that Creative Commons licenses combine, short and in full; each set exists in all versions.
CC_TERMS = {"by": "attribution", "by-sa": "attribution sharealike", "by-nd": "attribution noderivatives", "by-nc": "attribution noncommercial",
            "by-nc-sa": "attribution noncommercial sharealike", "by-nc-nd": "attribution noncommercial noderivatives"}
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]
#: Short names that mean other things too; they count only with a version or in a notice.
AMBIGUOUS = {"apache", "epl", "mpl", "zpl"}
#: Sentences that license texts and file headers are known by.
SENTENCES = {
    "mit": ["permission is hereby granted free of charge"],
    "boost-1.0": ["permission is hereby granted free of charge to any person or organization obtaining a copy"],
    "bsd": ["redistribution and use in source and binary forms"],
    "bsd-3-clause": ["contributors may be used to endorse or promote products derived from this software"],
    "bsd-4-clause": ["all advertising materials mentioning features or use of this software must display"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
            "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"],
    "zlib": ["this software is provided as is without any express or implied warranty"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "apache-2.0": ["terms and conditions for use reproduction and distribution"],
    "gpl": ["this program is free software you can redistribute it and or modify it"],
    "lgpl": ["this library is free software you can redistribute it and or modify it"],
}
#: SPDX identifiers that differ from the labels.
SPDX_IDS = {"boost-1.0": "bsl 1 0", "psf-2.0": "(?:psf|python) 2 0"}
_SPDX = "spdx license identifier"
#: An identifier of an SPDX expression and the operator after it.
_SPDX_TERM = r"[0-9a-z]+(?: (?:[0-9]+[a-z]?|only|or later|clause|by|nc|sa|nd))*(?: with(?: [0-9a-z]+){1,5}?)? (?:or|and) "
_NOTICE = r"(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?(?:gnu )?"


class Rule(NamedTuple):
    label: str
    phrase: str
    pattern: str
    priority: int
    score: float


def _version(text: str, joined: str) -> str:
    """A version after a name, as in "GPL 3.0", "GPL version 3" and, with ``joined`` in between, "GPLv3"."""
    major, minor = text.split(".")
    return rf"(?: (?:version |v ?)?|{joined}){major}" + (rf"(?: {minor})?(?! [0-9] )" if minor == "0" else f" {minor}")


def signature_rules() -> list[Rule]:
    """All rules: names alone, with a version, and within a notice that grants the license; license texts; SPDX identifiers."""
    named = [(label, phrase, "", 1, 0.5) for label, phrases in PLAIN.items() for phrase in phrases]
    named += [(label, phrase, "", 1, 0.5) for label, (phrases, _) in VERSIONED.items() for phrase in phrases if phrase not in PLAIN.get(label, [])]
    named += [(f"{label}-{version}", phrase, _version(version, "v" if phrase in AMBIGUOUS else "v?"), 2, 0.8)
              for label, (phrases, versions) in VERSIONED.items() for phrase in phrases for version in versions]
    named += [(f"cc-{terms}-{version}", phrase, " " + version.replace(".", " "), 2, 0.8)
              for terms, full in CC_TERMS.items() for version in CC_VERSIONS
              for phrase in ("cc " + terms.replace("-", " "), "creative commons " + full)]
    rules = []
    for label, phrase, version, priority, score in named:
        if version or phrase not in AMBIGUOUS:
            rules.append(Rule(label, phrase, f"(?<= ){phrase}{version}(?= )", priority, score))
        rules.append(Rule(label, phrase, f"(?<= ){_NOTICE}{phrase}{version}(?= )", priority, score + 0.2))
    rules += [Rule(label, phrase, f"(?<= ){phrase}(?= )", 1, 0.9) for label, phrases in SENTENCES.items() for phrase in phrases]
    # a later term's match spans the earlier ones, which its lower priority keeps from being suppressed
    rules += [Rule(label, _SPDX, f"(?<= ){_SPDX} {_SPDX_TERM * k}{SPDX_IDS.get(label, re.sub('[-.]', ' ', label))}(?= )", -k, 1.0)
              for label in dict.fromkeys(x[0] for x in named) for k in range(3)]
    return rules


def hints(phrases: Iterable[str]) -> list[str]:
    """A few beginnings of words of which each phrase has one, so that texts without any hold no phrase."""
    found = [" licen"]
    for phrase in sorted(set(phrases), key=lambda phrase: (len(phrase), phrase)):
        if not any(hint in f" {phrase} " for hint in found):
            found.append(" " + max(phrase.split(), key=lambda word: (len(word), word)))
    return found


def normal_words(text: Column) -> Column:
    """The words of ``text``, each between single blanks; one blank for a text without words."""
    return F.regexp_replace(F.concat(F.lit(" "), F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), F.lit(" ")), SEPARATORS, " ")


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column) -> Column:
    """First and end word of each match: the blanks before a match tell the number of its first word."""
    between, matches = F.split(words, pattern), F.regexp_extract_all(words, pattern, F.lit(0))
    start = F.struct(F.lit(-1).alias("at"), F.expr("array()").cast("array<struct<first:int,end:int>>").alias("found"))

    def step(acc: Column, pair: Column) -> Column:
        first = acc["at"] + _blanks(pair["between"])
        end = first + _blanks(pair["match"]) + 1
        return F.struct((end - 1).alias("at"), F.concat(acc["found"], F.array(F.struct(first.alias("first"), end.alias("end")))).alias("found"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("between"), matches.alias("match"))
    return F.aggregate(pairs, start, step)["found"]


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``detections`` and ``license_score``.

    ``detections`` has one entry per match: label, phrase, first and end word,
    priority, score and whether a longer match suppresses it.
    ``license_score`` is the best score of those that aren't suppressed, 0
    without any.  All rows and other columns stay; null and empty texts have no
    words and no detections.
    """
    words = F.col("_words")
    rules = F.array(*(F.struct(F.lit(r.label).alias("label"), F.lit(r.phrase).alias("phrase"), F.lit(r.pattern).alias("pattern"),
                               F.lit(r.priority).alias("priority"), F.lit(r.score).alias("score")) for r in signature_rules()))
    none = "array<struct<label:string,phrase:string,first_word:int,end_word:int,priority:int,score:double>>"
    hinted = F.lit(False)
    for hint in hints(r.phrase for r in signature_rules()):
        hinted = hinted | F.contains(words, F.lit(hint))
    matches = F.flatten(F.transform(
        F.filter(rules, lambda r: F.contains(words, r["phrase"])),
        lambda r: F.transform(_places(words, r["pattern"]), lambda at: F.struct(
            r["label"].alias("label"), r["phrase"].alias("phrase"), at["first"].alias("first_word"), at["end"].alias("end_word"),
            r["priority"].alias("priority"), r["score"].alias("score")))))

    def covers(a: Column, b: Column) -> Column:
        longer = (a["end_word"] - a["first_word"]) > (b["end_word"] - b["first_word"])
        return (a["first_word"] <= b["first_word"]) & (a["end_word"] >= b["end_word"]) & (a["priority"] >= b["priority"]) & longer

    found = F.col("_found")
    detections = F.transform(found, lambda d: F.struct(*(d[c].alias(c) for c in (
        "label", "phrase", "first_word", "end_word", "priority", "score")), F.exists(found, lambda e: covers(e, d)).alias("suppressed")))
    return (docs.drop("n_words", "detections", "license_score").withColumn("_words", normal_words(F.col(text)))
            .withColumn("_found", F.when(hinted, matches).otherwise(F.expr("array()").cast(none)))
            .withColumn("n_words", (_blanks(words) - 1).cast("long"))
            .withColumn("detections", detections)
            .withColumn("license_score", F.coalesce(F.array_max(F.transform(
                F.filter("detections", lambda d: ~d["suppressed"]), lambda d: d["score"])), F.lit(0.0)))
            .drop("_words", "_found"))
