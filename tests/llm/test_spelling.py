from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F
from rows import documents

from changefeed.llm import spelling
from changefeed.llm.spelling import spelling_variants, words


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, times=10):
    """The same rows by comparing all pairs of words."""
    lowered = ("".join(c.lower() if "A" <= c <= "Z" else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in Counter(lowered).items() if len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= times * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def misspelled_texts(seed):
    """Invented texts of a few frequent words, in which letters are deliberately lost, added or replaced."""
    rng = random.Random(seed)
    stems = ["lantern", "harbours", "Überraschung", "señalización", "aaaaaaaa", "anagrams", "margnasa", "straße" * 3]
    texts = []
    for _ in range(300):
        found = rng.choices(stems, weights=[300, 100, 60, 30, 20, 10, 5, 3], k=30)
        for i, word in enumerate(found):
            for _ in range(rng.choice((0, 0, 0, 0, 1, 1, 2))):
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(("", "a", "é", word[at] * 2)) + word[at + 1 :]
            found[i] = word
        texts.append(" ".join(found))
    return texts


def variants(docs):
    return spelling_variants(words(docs))


def test_equals_comparing_all_words(spark, monkeypatch):
    texts = misspelled_texts(2)
    frame = documents(spark, enumerate(texts)).persist()
    found = variants(frame).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(texts)
    assert any(r.form and r.root != r.form for r in found)
    # Smaller parts and longer searches give the same rows.
    monkeypatch.setattr(spelling, "PART_WORDS", 5)
    monkeypatch.setattr(spelling, "FEW_PAIRS", 0)
    assert {tuple(r) for r in variants(frame).collect()} == {tuple(r) for r in found}
    frame.unpersist()


def test_odd_rows(spark):
    # Runs of letters far longer than any word, one of them a letter short.
    texts = [None, "", "12 ?!", "Lantern LANTERN lantern7lantern", "lanter lantern×lantern÷lantern", "é" * 50_000 + " " + "é" * 49_999, "é" * 50_000 + " " + "é" * 49_999]
    docs = documents(spark, [(None, t) for t in texts]).withColumn("word", F.lit("x")).withColumn("n", F.lit(1)).withColumn("part", F.lit(1))
    assert {tuple(r) for r in variants(docs).collect()} == expected(texts)


def test_empty_table(spark):
    assert variants(documents(spark, [])).collect() == []
