"""Properties of the event job on random small feeds (ids drawn from a tiny pool so keys repeat).

The ids and names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changefeed import schemas
from changefeed.plans.account_events import contract_messages

UTC = dt.timezone.utc
IDS = st.one_of(st.none(), st.sampled_from(["1", "01", "2", "3"]))
PARTIES = st.one_of(st.none(), st.sampled_from(["7", "8", "9"]))
TEXT = st.one_of(st.none(), st.sampled_from(["", " x ", "Zoë", 'a "b", c']))
DAY = st.sampled_from([dt.date(2026, 12, 1), dt.date(2026, 12, 2)])
TIME = st.one_of(st.none(), st.sampled_from([dt.datetime(2020, 1, 1, 12, 0, 0, 123000, tzinfo=UTC)]))

ACCOUNT = st.tuples(DAY, st.one_of(st.none(), st.sampled_from([0, 1])), IDS, TEXT, TIME, TEXT, TEXT, TEXT, TEXT,
                    TEXT, TEXT)
RELATION = st.tuples(DAY, IDS, PARTIES, st.sampled_from(["F-N", "F-S", "f-n"]), TIME)
ADDRESS = st.tuples(DAY, PARTIES, TEXT, TEXT, TEXT, TEXT, TEXT, st.one_of(st.none(), DAY))


def _relation_counts(accounts, relations, addresses):
    """Per account id: the number of (relation, matching address or none) pairs."""
    per_party = Counter(a[1] for a in addresses if a[1] is not None)
    counts = Counter()
    for r in relations:
        if r[1] is not None:
            counts[r[1]] += per_party.get(r[2], 0) if r[2] is not None and per_party.get(r[2]) else 1
    return counts


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    accounts=st.lists(ACCOUNT, max_size=8),
    relations=st.lists(RELATION, max_size=10),
    addresses=st.lists(ADDRESS, max_size=6),
)
def test_one_event_per_account_row_with_all_its_relations(spark, accounts, relations, addresses):
    a = spark.createDataFrame(accounts, schemas.ACCOUNTS)
    r = spark.createDataFrame(relations, schemas.RELATIONS)
    d = spark.createDataFrame(addresses, schemas.ADDRESSES)
    messages = contract_messages(a, r, d, event_type="C", active_only=False, run_at="2026-12-31T00:00:00Z")
    rows = messages.collect()
    assert Counter(m.key for m in rows) == Counter(x[2] for x in accounts)
    expected = _relation_counts(accounts, relations, addresses)
    for m in rows:
        payload = json.loads(m.value)["payload"]
        got = len(payload.get("partyRelations", []))
        assert got == (expected.get(m.key, 0) if m.key is not None else 0)
        assert ("partyRelations" in payload) == (got > 0)
    shuffled = contract_messages(
        a.orderBy("tax_id").repartition(3), r.repartition(5), d.coalesce(1),
        event_type="C", active_only=False, run_at="2026-12-31T00:00:00Z",
    )
    assert sorted(m.value for m in shuffled.collect()) == sorted(m.value for m in rows)
