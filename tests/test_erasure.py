"""Erasure of closed accounts: what stays, and that a second run finds nothing."""

from __future__ import annotations

from collections import Counter

import pytest
from datasets import data_dir, odd_dir

from changefeed.plans.erasure import CUTOFF, erase_closed_accounts
from changefeed.tables import read_feeds


@pytest.mark.parametrize("folder", [odd_dir(), data_dir("sf0.001")], ids=["odd", "sf0.001"])
def test_all_other_rows_stay(spark, scratch, folder):
    feeds = read_feeds(spark, folder)
    removed = erase_closed_accounts(*feeds, CUTOFF, f"{scratch}/first").collect()
    due = {kind: {r.id for r in removed if r.kind == kind} for kind in ("account", "party")}
    assert due["account"] and due["party"] and len(removed) == len(due["account"]) + len(due["party"])
    remaining = read_feeds(spark, f"{scratch}/first")
    for before, after, kind, key in zip(feeds, remaining, ("account", "account", "party"), ("account_id", "account_id", "party_id"), strict=True):
        assert Counter(after.collect()) == Counter(r for r in before.collect() if r[key] not in due[kind])
    assert sum(r.rows_removed for r in removed) == sum(df.count() for df in feeds) - sum(df.count() for df in remaining)
    assert erase_closed_accounts(*remaining, CUTOFF, f"{scratch}/second").count() == 0
