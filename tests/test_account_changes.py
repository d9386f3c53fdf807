"""Histories and change events of accounts, against a replay of the deliveries in plain Python."""

from __future__ import annotations

import json
import random
import re
from collections import defaultdict
from datetime import timezone
from itertools import groupby

import pytest
from datasets import data_dir, odd_dir

from changefeed import schemas
from changefeed.streaming.history import HISTORY_COLUMNS, AccountHistory
from changefeed.tables import read_table

FOLDERS = [data_dir("sf0.001"), odd_dir()]
ATTRIBUTES = ("sourceSystemIdentifier", "contractStartDateTime", "contractTitle", "taxIdentifier", "contractBranchCode", "contractCountry")


def order(row):
    """Rows compare column by column, nulls lowest."""
    return [(v is not None, v) for v in row]


def present(fields):
    return {k: v for k, v in fields.items() if v is not None}


def instant(time):
    if time is None:
        return None
    time = time.astimezone(timezone.utc)
    return f"{time:%Y-%m-%dT%H:%M:%S}.{time.microsecond // 1000:03}Z"


def new_values(row):
    titles = [{"contractTitleLineType": f"lgl_ttl_ln_{i}", "contractTitleLine": t} for i, t in ((1, row.legal_title_1), (2, row.legal_title_2)) if t is not None]
    tax = present({"taxIdType": row.tax_id_type, "taxId": row.tax_id})
    return dict(zip(ATTRIBUTES, (row.source_sys, instant(row.account_start_date), titles, tax, row.branch_code, row.country), strict=True))


def states(accounts):
    """Each account's rows by day, one for each day."""
    found = defaultdict(dict)
    for row in accounts:
        if row.account_id is not None:
            days = found[row.account_id]
            days[row.load_date] = max(row, days.get(row.load_date, row), key=order)
    return {account: [days[d] for d in sorted(days)] for account, days in found.items()}


def expected_updates(accounts):
    found = {}
    for account, rows in states(accounts).items():
        for before, row in zip([None, *rows], rows):
            was, now = (r is not None and r.active_ind == 1 for r in (before, row))
            if not was and not now:
                continue
            operation = "UPDATE" if was and now else "INSERT" if now else "DELETE"
            old, new = new_values(before) if was else {}, new_values(row) if now else {}
            payload = {
                a: present({"operation": operation, "newValue": new.get(a), "oldValue": old.get(a)})
                for a in ATTRIBUTES if operation != "UPDATE" or old[a] != new[a]
            }
            if payload:
                found[row.load_date, account] = (operation, payload)
    return found


def expected_states(accounts, relations, addresses):
    home, roles = {}, defaultdict(dict)
    for row in addresses:
        rank = order((row.address_start_date, *row))
        if row.party_id not in home or home[row.party_id][0] < rank:
            home[row.party_id] = (rank, row)
    for row in relations:
        pairs, pair = roles[row.account_id], (row.party_id, row.relation_type)
        pairs[pair] = max(row, pairs.get(pair, row), key=order)

    def insert(value):
        return present({"operation": "INSERT", "newValue": value})

    def relation(row):
        found = {"partyIdentifier": insert(row.party_id), "partyRelationshipType": insert(row.relation_type), "partyRelationStartDateTime": insert(instant(row.relation_start_date))}
        if row.party_id is not None and row.party_id in home:
            a = home[row.party_id][1]
            start = a.address_start_date and a.address_start_date.isoformat()
            lines = {"addressLine1": a.address_line_1, "addressLine2": a.address_line_2, "addressCity": a.city, "addressPostalCode": a.postal_code, "addressCountry": a.country_of_address, "addressStartDate": start}
            found["partyAddress"] = insert(present(lines))
        return found

    found = {}
    for account, rows in states(accounts).items():
        found[account] = None
        if rows[-1].active_ind == 1:
            pairs = roles.get(account, {})
            nested = [relation(pairs[pair]) for pair in sorted(pairs, key=order)]
            payload = {"contractIdentifier": insert(account)} | {a: insert(v) for a, v in new_values(rows[-1]).items()}
            found[account] = payload | ({"partyRelations": nested} if nested else {})
    return found


def expected_history(accounts):
    found = set()
    for account, rows in states(accounts).items():
        versions = [next(same) for _, same in groupby(rows, key=lambda r: [r[c] for c in HISTORY_COLUMNS[3:]])]
        for row, after in zip(versions, [*versions[1:], None]):
            found.add((account, row.load_date, after and after.load_date, *[row[c] for c in HISTORY_COLUMNS[3:]]))
    return found


def parsed(text):
    return text and json.loads(text)


def test_history_is_the_same_in_any_order_of_arrival_and_after_stops(spark, scratch):
    accounts = read_table(spark, FOLDERS[1], "accounts")
    rows = accounts.collect()
    history = AccountHistory(spark, f"{scratch}/history", compact_every=2)
    assert history.table().collect() == []
    shuffled = rows + rows[:200]
    random.Random(4).shuffle(shuffled)
    for part in range(5):
        spark.createDataFrame(shuffled[part::5], schemas.ACCOUNTS).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(schemas.ACCOUNTS).parquet(f"{scratch}/landing")
        AccountHistory(spark, f"{scratch}/history", compact_every=2).start(stream).awaitTermination()
        seen = {tuple(r) for r in history.table().collect()}
        assert seen == expected_history([r for p in range(part + 1) for r in shuffled[p::5]])
    # A batch that was applied before its stop is applied again.
    history._apply(spark.createDataFrame(shuffled[4::5], schemas.ACCOUNTS), 4)
    again = history.table().collect()
    assert len(again) == len(seen) and {tuple(r) for r in again} == seen


def plain_murmur2(data):
    mask, factor = 0xFFFFFFFF, 0x5BD1E995
    state = 0x9747B28C ^ len(data)
    whole = len(data) // 4 * 4
    for i in range(0, whole, 4):
        word = int.from_bytes(data[i : i + 4], "little") * factor & mask
        state = (state * factor & mask) ^ ((word ^ word >> 24) * factor & mask)
    if data[whole:]:
        state = (state ^ int.from_bytes(data[whole:], "little")) * factor & mask
    state = (state ^ state >> 13) * factor & mask
    state ^= state >> 15
    return state - (1 << 32) if state >> 31 else state
