"""Returning holders, against a comparison of all names in plain Python."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import date

import pytest
from datasets import data_dir, odd_dir
from pyspark.sql import functions as F

from changefeed import schemas
from changefeed.plans.screening import _with_one_left_out, returning_holders
from changefeed.tables import read_table


def distance(a, b):
    """0, 1, or 2 for anything more."""
    if a == b:
        return 0
    if abs(len(a) - len(b)) > 1:
        return 2
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return 1 if a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :] else 2


def expected(rows):
    latest = {}
    for row in rows:
        order = [(v is not None, v) for v in row]
        if row.account_id is not None and (row.account_id not in latest or order > latest[row.account_id][0]):
            latest[row.account_id] = order, row
    holders = defaultdict(lambda: defaultdict(set))
    for _, row in latest.values():
        for title in (row.legal_title_1, row.legal_title_2):
            name = re.sub(" +", " ", (title or "").lower()).strip(" ")
            if name:
                holders[row.active_ind][name].add(row.account_id)
    found = []
    for name, accounts in holders[1].items():
        near = {other: d for other in holders[0] if (d := distance(name, other)) < 2}
        if near:
            found.append((name, min(near.values()), len(accounts), len(set().union(*(holders[0][n] for n in near)))))
    return sorted(found)


@pytest.mark.parametrize("folder", [odd_dir(), data_dir("sf0.001")], ids=["odd", "sf0.001"])
def test_stored_accounts(spark, folder):
    accounts = read_table(spark, folder, "accounts")
    assert sorted(tuple(r) for r in returning_holders(accounts).collect()) == expected(accounts.collect())


def test_names_that_are_hardly_apart(spark):
    rng, rows = random.Random(5), []
    for i in range(400):
        titles = [rng.choice([None, "", "  ", "É a", "Anna  B", *["".join(rng.choices("abÉ ", k=rng.randrange(1, 6))) for _ in range(6)]]) for _ in range(2)]
        rows.append((date(2026, 12, 1 + i % 3), rng.choice([0, 1, None]), str(rng.randrange(300)), None, None, *titles, None, None, None, None))
    accounts = spark.createDataFrame(rows, schemas.ACCOUNTS)
    found = sorted(tuple(r) for r in returning_holders(accounts).collect())
    assert len(found) > 20 and found == expected(accounts.collect())
    assert returning_holders(accounts.where("false")).count() == 0


def test_shortened_names_travel_as_hashes(spark):
    forms = spark.range(1).select(*[_with_one_left_out(F.lit(name)).alias(name) for name in ("anna", "ana", "otto")])
    assert {kind for _, kind in forms.dtypes} == {"array<bigint>"}
    anna, ana, otto = map(set, forms.first())
    assert len(anna) == 4 and anna & ana and not anna & otto
