"""License statements found in texts by ordered signature rules.

Each rule is a regular expression over the words of a phrase. A rule only runs on texts
that hold its keyword. Rules are ordered by how sure they are; a finding that lies inside
one of a surer rule is suppressed. Plain phrases of the base list are always reported.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed.llm import words

#: Phrases that are always reported, wherever their words follow each other.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
BASE_SCORE = 0.5

#: Names of each license, after the word that a text must hold before its rules run.
LICENSE_NAMES = """
apache     apache-2.0     apache license version 2 0 | apache license 2 0 | apache 2 0
apache     apache-1.1     apache license version 1 1 | apache software license 1 1
mit        mit            mit license | mit licence | expat license
bsd        bsd-3-clause   bsd 3 clause license | 3 clause bsd license | new bsd license | modified bsd license
bsd        bsd-2-clause   bsd 2 clause license | 2 clause bsd license | simplified bsd license | freebsd license
bsd        0bsd           zero clause bsd license | bsd zero clause license
isc        isc            isc license
affero     agpl-3.0       gnu affero general public license version 3 | gnu affero general public license v3 | affero general public license
agpl       agpl-3.0       agpl v3 | agpl 3 0 | agplv3
lesser     lgpl-3.0       gnu lesser general public license version 3 | gnu lesser general public license v3
lesser     lgpl-2.1       gnu lesser general public license version 2 1 | gnu lesser general public license v2 1
lgpl       lgpl-3.0       lgpl v3 | lgpl 3 0 | lgplv3
lgpl       lgpl-2.1       lgpl v2 1 | lgpl 2 1 | lgplv2 1
general    gpl-3.0        gnu general public license version 3 | gnu general public license v3 | general public license version 3
general    gpl-2.0        gnu general public license version 2 | gnu general public license v2 | general public license version 2
gpl        gpl-3.0        gpl v3 | gpl 3 0 | gplv3
gpl        gpl-2.0        gpl v2 | gpl 2 0 | gplv2
mozilla    mpl-2.0        mozilla public license version 2 0 | mozilla public license 2 0 | mozilla public license v 2 0
mozilla    mpl-1.1        mozilla public license version 1 1 | mozilla public license 1 1
eclipse    epl-2.0        eclipse public license version 2 0 | eclipse public license 2 0 | eclipse public license v 2 0
eclipse    epl-1.0        eclipse public license version 1 0 | eclipse public license 1 0 | eclipse public license v 1 0
european   eupl-1.2       european union public licence version 1 2 | european union public licence 1 2
boost      bsl-1.0        boost software license version 1 0 | boost software license 1 0 | boost software license
artistic   artistic-2.0   artistic license 2 0 | artistic license version 2 0
zlib       zlib           zlib license | zlib libpng license
unlicense  unlicense      unlicense
wtfpl      wtfpl          wtfpl | wtfpl version 2
python     psf-2.0        python software foundation license version 2 | python software foundation license
postgresql postgresql     postgresql license | postgresql licence
sil        ofl-1.1        sil open font license version 1 1 | sil open font license 1 1 | sil open font license
database   odbl-1.0       open database license version 1 0 | open database license 1 0 | open database license
database   odc-by-1.0     open data commons attribution license
documentation gfdl-1.3    gnu free documentation license version 1 3 | gnu free documentation license
domain     public-domain  public domain
cc0        cc0-1.0        cc0 1 0 universal | cc0 1 0 | cc0
"""

#: Terms of the attribution licenses, each in the given versions.
ATTRIBUTION_TERMS = {
    "by": "attribution",
    "by-sa": "attribution sharealike | attribution share alike",
    "by-nd": "attribution noderivatives | attribution noderivs",
    "by-nc": "attribution noncommercial | attribution non commercial",
    "by-nc-sa": "attribution noncommercial sharealike | attribution non commercial share alike",
    "by-nc-nd": "attribution noncommercial noderivatives | attribution noncommercial noderivs",
}
ATTRIBUTION_VERSIONS = ("4 0", "3 0", "2 5", "2 0", "")

#: Phrases that only stand in a license's own text or notice, after the word that must be present.
#: "..." leaves out up to ``SKIPPED_BYTES`` of text. The longest phrase wins where they overlap.
LICENSE_TEXTS = """
hereby       mit           permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction
hereby       bsl-1.0       permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
hereby       isc           permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
hereby       0bsd          permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
hereby       postgresql    permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
redistribution bsd-3-clause redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met ... may be used to endorse or promote products derived from this software
redistribution bsd-2-clause redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
unencumbered unlicense     this is free and unencumbered software released into the public domain
warranty     zlib          this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software
affero       agpl-3.0      gnu affero general public license as published by the free software foundation either version 3
lesser       lgpl-3.0      gnu lesser general public license as published by the free software foundation either version 3
lesser       lgpl-2.1      gnu lesser general public license as published by the free software foundation either version 2 1
general      gpl-3.0       gnu general public license as published by the free software foundation either version 3
general      gpl-2.0       gnu general public license as published by the free software foundation either version 2
"""
TEXT_SCORE = 0.98
SKIPPED_BYTES = 2000

#: Ways to state a license, surest first. A bare name may only mention it.
STATEMENTS = {
    "spdx license identifier {}": 0.99,
    "licensed under the terms of the {}": 0.97,
    "licensed under (?:a |an |the )?{}": 0.95,
    "released under (?:a |an |the )?{}": 0.95,
    "distributed under (?:a |an |the )?{}": 0.95,
    "available under (?:a |an |the )?{}": 0.9,
    "subject to the {}": 0.8,
    "{}": 0.6,
}

_GAP = rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"
_WORD = rb"[0-9a-z\x80-\xff]"


class Rule(NamedTuple):
    score: float
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]


def _pattern(phrase: str) -> re.Pattern[bytes]:
    """Match the phrase's words in a row, whatever separates them."""
    skipped = rb"[\x00-\xff]{1,%d}?(?<!" % SKIPPED_BYTES + _WORD + rb")"
    words_in_row = phrase.encode().replace(b" ... ", b"...").replace(b" ", _GAP).replace(b"...", skipped)
    return re.compile(rb"(?<!" + _WORD + rb")" + words_in_row + rb"(?!" + _WORD + rb")")


@cache
def base_rules() -> tuple[Rule, ...]:
    return tuple(Rule(BASE_SCORE, label, phrase.split()[0].encode(), _pattern(phrase)) for phrase, label in BASE_PHRASES.items())


@cache
def signature_rules() -> tuple[Rule, ...]:
    """Every statement of every license name, and license texts, surest and longest first.

    Besides their names, licenses are known by their SPDX identifiers. One of a single word,
    such as MIT, only counts in a statement.
    """
    names, identifiers = [], set()
    for line in LICENSE_NAMES.strip().splitlines():
        keyword, label, phrases = line.split(None, 2)
        names += [(keyword, label, phrase.strip()) for phrase in phrases.split("|")]
        identifiers.add((re.split("[-.]", label)[0], label, re.sub("[-.]", " ", label)))
    for terms, phrases in ATTRIBUTION_TERMS.items():
        for version in ATTRIBUTION_VERSIONS:
            label = f"cc-{terms}-{version.replace(' ', '.')}" if version else f"cc-{terms}"
            names.append(("cc", label, f"cc {terms.replace('-', ' ')} {version}".strip()))
            names += [("commons", label, f"creative commons {phrase.strip()}(?: international| unported)? {version}".strip()) for phrase in phrases.split("|")]
    rules = [(score, name, label, keyword, form) for keyword, label, name in names for form, score in STATEMENTS.items()]
    known = {(label, name) for _, label, name in names}
    rules += [
        (score, name, label, keyword, form)
        for keyword, label, name in sorted(identifiers) if (label, name) not in known
        for form, score in STATEMENTS.items() if form != "{}" or " " in name
    ]
    for line in LICENSE_TEXTS.strip().splitlines():
        keyword, label, phrase = line.split(None, 2)
        rules.append((TEXT_SCORE, phrase, label, keyword, "{}"))
    rules.sort(key=lambda r: (-r[0], -len(r[1]), r[1]))
    return tuple(Rule(score, label, keyword.encode(), _pattern(form.format(name))) for score, name, label, keyword, form in rules)


@cache
def _keyword_pattern(keyword: bytes) -> re.Pattern[bytes]:
    """Match words that start with the keyword."""
    return re.compile(rb"(?<!" + _WORD + rb")" + keyword)


class Spans:
    """Spans of which none lies inside another, in order, so that both ends ascend."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, start: int, end: int) -> bool:
        """Add a span unless one that is already there contains it."""
        place = bisect_right(self.starts, start)
        if place and self.ends[place - 1] >= end:
            return False
        # Spans inside the new one follow it, but for one with the same start.
        first = place - (place > 0 and self.starts[place - 1] == start)
        last = max(first, bisect_right(self.ends, end))
        self.starts[first:last] = [start]
        self.ends[first:last] = [end]
        return True


class Finding(NamedTuple):
    start: int
    end: int
    score: float
    label: str
    base: bool


def find_licenses(text: bytes) -> list[Finding]:
    """The findings in a text whose letters A to Z are in lower case, as byte spans."""
    kept: list[Finding] = []
    spans = Spans()
    keywords: dict[bytes, bool] = {}
    for rule in signature_rules():
        if rule.keyword not in keywords:
            keywords[rule.keyword] = rule.keyword in text and _keyword_pattern(rule.keyword).search(text) is not None
        if keywords[rule.keyword]:
            for match in rule.pattern.finditer(text):
                if spans.add(*match.span()):
                    kept.append(Finding(*match.span(), rule.score, rule.label, False))
    for rule in base_rules():
        kept += [Finding(*match.span(), rule.score, rule.label, True) for match in rule.pattern.finditer(text)]
    return sorted(kept)


_FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField(
            "findings",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("label", T.StringType()),
                        T.StructField("base", T.BooleanType()),
                        T.StructField("score", T.DoubleType()),
                        T.StructField("word", T.LongType()),
                        T.StructField("quote", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


@F.arrow_udf(_FOUND)
def _scan(texts: pa.Array) -> pa.Array:
    keywords = sorted({rule.keyword for rule in (*signature_rules(), *base_rules())})
    rows = []
    for raw, run in zip(words.text_runs(texts), words.word_runs(texts, words.ALPHANUMERIC), strict=True):
        for i, count in enumerate(np.diff(run.bounds).tolist()):
            start, end = raw.offsets[i : i + 2].tolist()
            text = run.data[start:end].tobytes()
            findings = []
            if any(keyword in text for keyword in keywords):
                word_starts = run.starts[run.bounds[i] : run.bounds[i + 1]] - start
                for f in find_licenses(text):
                    quote = raw.data[start + f.start : start + f.end].tobytes().decode()
                    findings.append({"label": f.label, "base": f.base, "score": f.score, "word": int(np.searchsorted(word_starts, f.start)), "quote": quote})
            rows.append({"n_words": count, "findings": findings})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("findings", pa.list_(pa.struct([("label", pa.string()), ("base", pa.bool_()), ("score", pa.float64()), ("word", pa.int64()), ("quote", pa.string())])))]))


def license_findings(text: str = "text") -> Column:
    """(n_words, findings) of a text: each finding's label, score, first word and quoted text."""
    return _scan(F.col(text))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Summarise the license findings of every row of ``docs`` (doc_id, text).

    Returns (doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score):
    the number of base phrases and the words where the first and last of them start (null
    without any), the distinct labels of base phrases and of all findings, sorted and joined
    by commas, and the score of the surest finding, 0 without any. Words are counted from 0;
    they hold digits, letters and non-ASCII characters. A null text is an empty one. Other
    columns are ignored.
    """
    found = docs.select("doc_id", license_findings().alias("f")).select("doc_id", "f.*")
    base = F.filter("findings", lambda f: f["base"])

    def labels(findings: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(findings, lambda f: f["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(F.transform(base, lambda f: f["word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda f: f["word"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("findings")).alias("labels"),
        F.coalesce(F.array_max(F.transform("findings", lambda f: f["score"])), F.lit(0.0)).alias("score"),
    )
