"""Shared passages are located in long texts, exactly as far as the texts are equal."""

from __future__ import annotations

import random

from rows import documents

from changefeed.llm.passages import shared_passages


def prose(rng, size):
    return " ".join(rng.choice(("é", "ü", "w")) + str(rng.randrange(30000)) for _ in range(size))


def test_a_passage_of_two_very_long_texts_is_located(spark):
    rng = random.Random(1)
    passage = prose(rng, 200)
    ours, theirs = prose(rng, 20000), prose(rng, 20000)
    text, doc = f"{ours[:70001]} {passage} {ours[70001:]}", f"{theirs[:30011]} {passage} {theirs[30011:]}"
    found = shared_passages(documents(spark, [(1, text)]), documents(spark, [(2, doc), (3, prose(rng, 300))])).collect()
    assert len(found) == 1 and (found[0].text_id, found[0].doc_id) == (1, 2)
    row = found[0]
    assert doc[row.start : row.end] == text[row.text_start : row.text_start + row.end - row.start]
    assert abs(row.start - 30012) <= 8 and abs(row.end - 30012 - len(passage)) <= 8


def test_passages_equal_those_of_comparing_all_places(spark):
    rng = random.Random(2)
    texts = [(i, prose(rng, 120)) for i in range(6)]
    docs = []
    for i in range(40):
        pieces = [prose(rng, 20)]
        for _, text in rng.sample(texts, 2):
            start = rng.randrange(len(text) - 150)
            pieces += [text[start : start + rng.randrange(20, 150)], prose(rng, 10)]
        docs.append((100 + i, "|".join(pieces)))
    found = shared_passages(documents(spark, texts), documents(spark, [*docs, docs[0]]), least_characters=60).collect()
    for doc_id, doc in docs:
        for text_id, text in texts:
            ours = sorted((r.start, r.end) for r in found if (r.doc_id, r.text_id) == (doc_id, text_id))
            assert all(doc[a:b] in text and b - a >= 60 for a, b in ours)
            # Every equal run that is longer by what may be missing at its ends is inside one of them.
            for start in range(len(doc) - 76):
                if doc[start : start + 76] in text:
                    assert any(a <= start + 8 and start + 68 <= b for a, b in ours)
            assert doc_id != 100 or len(ours) == 2 * len(set(ours))


def test_odd_texts_share_nothing_or_themselves(spark):
    rows = [(None, "no id"), (1, None), (2, ""), (3, "short"), (4, "again and " * 5000), (5, "again and " * 5000)]
    docs = documents(spark, rows).selectExpr("*", "'x' AS anchor", "'x' AS start", "'x' AS row")
    found = shared_passages(docs, docs).collect()
    assert sorted((r.text_id, r.doc_id) for r in found) == [(4, 4), (4, 5), (5, 4), (5, 5)]
    assert all(r.end - r.start > 49_980 for r in found)
    assert shared_passages(docs.where("false"), docs).count() == shared_passages(docs, docs.where("false")).count() == 0
