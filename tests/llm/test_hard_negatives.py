from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from changefeed.llm import hard_negatives as module
from changefeed.llm.hard_negatives import exact_scores, hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, block string"


def expected(rows, is_anchor, positives=5, negatives=3):
    """The same rows by comparing every anchor with every vector."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    found = set()
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, other) for i, other, v in rows if len(v) == len(vector))
        alike = [(i, -s) for s, i, other in scored if other == label and i != anchor][:positives]
        for positive, bound in alike:
            inside = [(i, -s) for s, i, other in scored if other != label and 50 * bound <= -100 * s <= 95 * bound]
            found |= {(anchor, positive, rank, i, bound, s) for rank, (i, s) in enumerate(inside[:negatives], 1)}
    return found


def vectors(count, width=6, seed=3):
    """Invented vectors near a common direction, some equal, so that scores tie."""
    rng = random.Random(seed)
    rows = [(i, rng.randrange(3), [np.float32(rng.choice((0.25, 0.5, 0.75)) + (i % 4) / 8).item() for _ in range(width)]) for i in range(count)]
    rng.shuffle(rows)
    return rows


def test_scores_are_exact_for_any_size():
    rng = np.random.default_rng(5)
    for width, largest in ((1, 3), (64, 256), (9000, 300), (2, 1 << 27)):
        left, right = rng.integers(-largest, largest, (20, width)), rng.integers(-largest, largest, (30, width))
        assert (exact_scores(left, right) == left @ right.T).all()
    assert (exact_scores(left * 0, right) == 0).all()


def test_equals_comparing_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 40)  # several blocks of anchors and of rows
    rows = vectors(300)
    found = hard_negatives(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), F.col("vec_id") % 3 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows, lambda i: i % 3 == 0)


def test_copies_of_anchors_are_never_broadcast(spark, monkeypatch):
    frame, plans = spark.createDataFrame([(*r, "x") for r in vectors(50)], SCHEMA), []
    compare = type(frame).mapInArrow

    def noted(blocks, *args):
        plans.append(blocks._jdf.queryExecution().executedPlan().toString())
        return compare(blocks, *args)

    monkeypatch.setattr(type(frame), "mapInArrow", noted)
    hard_negatives(frame, F.col("vec_id") % 3 == 0)
    assert len(plans) == 2 and not any("Broadcast" in plan for plan in plans)


def test_odd_rows(spark):
    good = vectors(40) + [(100, 1, [0.5] * 3), (101, 1, [0.5] * 3), (102, 2, [0.4] * 3)]
    v = [0.5] * 6
    out = [(None, 1, v), (200, None, v), (201, 1, None), (202, 1, [None, *v[1:]]), (203, 1, [math.nan, *v[1:]]), (204, 1, [math.inf, *v[1:]]), (205, 1, [1e30] * 6)]
    repeated = [(i, 9, e) for i, _, e in good[:5]] + good[:5]
    found = hard_negatives(spark.createDataFrame([(*r, "x") for r in good + out + repeated], SCHEMA), F.lit(True)).collect()
    assert {tuple(r) for r in found} == expected(good, lambda i: True)


def test_without_anchors_or_rows(spark):
    frame = spark.createDataFrame([(*r, "x") for r in vectors(5)], SCHEMA)
    assert hard_negatives(frame, F.col("vec_id") > 99).collect() == []
    assert hard_negatives(frame.where("false"), F.lit(True)).collect() == []
