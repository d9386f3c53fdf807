from __future__ import annotations

import random
import re
from itertools import combinations

from pyspark.sql import functions as F
from rows import documents

from changefeed.llm import ngram_join
from changefeed.llm.ngram_join import similar_documents


def shingle_set(text, length):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(words) < length:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def expected(rows, length, percent):
    """(shingles, smallest reachable id) of each row, by comparing all pairs."""
    sets = {i: shingle_set(t, length) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def varied_copies(seed):
    """Invented texts of many lengths, each with copies that have ever more words replaced."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for size in (1, 2, 5, 8, 12, 20, 40, 90, 300, 700):
        base = rng.choices(vocabulary, k=size)
        for edits in (0, 0, 1, 1, 2, 3, size // 50, size // 40, size // 30, size // 20):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_those_of_comparing_all_pairs(spark):
    rows = varied_copies(1)
    for length, percent in ((4, 85), (5, 80)):
        found = similar_documents(documents(spark, rows), length, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows, length, percent)


def test_odd_rows(spark):
    long_text = " ".join(f"t{i}" for i in range(30_000))
    rows = [(7, "Same words  here\tnow again"), (3, "same WORDS here now again"), (3, "same words here now again"), (5, None), (6, ""), (8, " \n"), (None, "same words here now again"), (9, long_text), (2, long_text + " end")]
    docs = documents(spark, rows).withColumn("component", F.lit("x")).withColumn("segment", F.lit(1)).withColumn("n_shingles", F.lit(0))
    found = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs, 4, 85).collect()), key=str)
    assert found == sorted([(7, 2, 3), (3, 2, 3), (3, 2, 3), (5, 0, 5), (6, 0, 6), (8, 0, 8), (None, 2, None), (9, 29_997, 2), (2, 29_998, 2)], key=str)


def test_empty_table(spark):
    assert similar_documents(documents(spark, []), 4, 85).collect() == []


def test_a_passage_in_many_documents_does_not_make_them_candidates(spark):
    rng = random.Random(6)
    for size in (60, 400):
        passage = [f"c{i}" for i in range(size)]
        texts = [" ".join(passage + [f"w{rng.randrange(10**6)}" for _ in range(size)]) for _ in range(1000)]
        sets = documents(spark, enumerate(texts)).select("doc_id", ngram_join._profiles(5, 80)("text").alias("set")).select("doc_id", "set.*")
        together = ngram_join._shared_segments(sets).groupBy("segment").count()
        assert (together.agg(F.sum(F.expr("count * (count - 1) / 2"))).first()[0] or 0) < 5000
