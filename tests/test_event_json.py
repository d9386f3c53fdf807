"""JSON-producing jobs checked against a plain-Python rendering of the wire format.

The expected documents are built row by row with ``json.dumps`` from the Parquet
tables read by PyArrow, independently of Spark, and compared as multisets. Arrays
whose order is open (the relations of an account) are compared after sorting.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from changefeed.plans import nesting, records
from datasets import data_dir, odd_dir


@pytest.fixture(scope="module", params=[odd_dir(), data_dir("sf0.01")], ids=["odd", "sf0.01"])
def folder(request):
    return request.param


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _value(v):
    if isinstance(v, dt.datetime):
        v = v.astimezone(dt.timezone.utc)
        return v.strftime("%Y-%m-%dT%H:%M:%S.") + f"{v.microsecond // 1000:03d}Z"
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _compact(obj):
    """Drop null fields (recursively), as the writer does."""
    if isinstance(obj, dict):
        return {k: _compact(v) for k, v in obj.items() if v is not None}
    if isinstance(obj, list):
        return [_compact(v) for v in obj]
    return _value(obj)


def text(obj) -> str:
    return json.dumps(_compact(obj), separators=(",", ":"), ensure_ascii=False)


def change(v):
    return {"operation": "INSERT", "newValue": v}


def titles(a):
    lines = []
    for tag, col in (("lgl_ttl_ln_1", "legal_title_1"), ("lgl_ttl_ln_2", "legal_title_2")):
        if a[col] is not None:
            lines.append({"contractTitleLineType": tag, "contractTitleLine": a[col]})
    return lines


def address(d):
    return {
        "addressLine1": d["address_line_1"],
        "addressLine2": d["address_line_2"],
        "addressCity": d["city"],
        "addressPostalCode": d["postal_code"],
        "addressCountry": d["country_of_address"],
        "addressStartDate": d["address_start_date"],
    }


def account_fields(a):
    return {
        "sourceSystemIdentifier": change(a["source_sys"]),
        "contractStartDateTime": change(a["account_start_date"]),
        "contractTitle": change(titles(a)),
        "taxIdentifier": change({"taxIdType": a["tax_id_type"], "taxId": a["tax_id"]}),
        "contractBranchCode": change(a["branch_code"]),
        "contractCountry": change(a["country"]),
    }


@pytest.fixture(scope="module")
def tables(folder):
    return {n: _rows(folder, n) for n in ("accounts", "relations", "addresses")}


@pytest.fixture(scope="module")
def relations_by_account(tables):
    by_party = defaultdict(list)
    for d in tables["addresses"]:
        if d["party_id"] is not None:
            by_party[d["party_id"]].append(d)
    grouped = defaultdict(list)
    for r in tables["relations"]:
        base = {
            "partyIdentifier": change(r["party_id"]),
            "partyRelationshipType": change(r["relation_type"]),
            "partyRelationStartDateTime": change(r["relation_start_date"]),
        }
        matches = by_party.get(r["party_id"], []) if r["party_id"] is not None else []
        elements = [{**base, "partyAddress": change(address(d))} for d in matches] or [base]
        grouped[r["account_id"]].extend(elements)
    return grouped


def _canonical_payload(payload_text: str) -> str:
    payload = json.loads(payload_text)
    if "partyRelations" in payload:
        payload["partyRelations"] = sorted(payload["partyRelations"], key=lambda e: json.dumps(e, sort_keys=True))
    return json.dumps(payload, separators=(",", ":"), ensure_ascii=False)


def _payload(a, relations_by_account):
    rel = relations_by_account.get(a["account_id"]) if a["account_id"] is not None else None
    return {"contractIdentifier": change(a["account_id"]), **account_fields(a), "partyRelations": rel or None}


def _same(actual, expected):
    a, e = Counter(actual), Counter(expected)
    assert a == e, f"missing {list((e - a).elements())[:3]} extra {list((a - e).elements())[:3]}"


def test_account_changes(spark, folder, tables):
    got = [tuple(r) for r in records.account_changes(spark, folder).collect()]
    want = [(a["account_id"], *[text(v) for v in account_fields(a).values()]) for a in tables["accounts"]]
    _same(got, want)


def test_change_records_and_title_lines(spark, folder, tables):
    got = [tuple(r) for r in records.change_records(spark, folder).collect()]
    want = [
        (a["account_id"], text(change(a["branch_code"])), text(change(a["account_start_date"])),
         text(change({"taxIdType": a["tax_id_type"], "taxId": a["tax_id"]})))
        for a in tables["accounts"]
    ]
    _same(got, want)
    got = [tuple(r) for r in records.title_lines(spark, folder).collect()]
    _same(got, [(a["account_id"], text(titles(a))) for a in tables["accounts"]])


def test_address_jobs(spark, folder, tables):
    got = [tuple(r) for r in records.nested_addresses(spark, folder).collect()]
    _same(got, [(d["party_id"], text(address(d))) for d in tables["addresses"]])
    got = [tuple(r) for r in records.address_changes(spark, folder).collect()]
    _same(got, [(d["party_id"], text(change(address(d)))) for d in tables["addresses"]])


def test_relation_changes(spark, folder, tables):
    got = [tuple(r) for r in records.relation_changes(spark, folder).collect()]
    want = [
        (r["account_id"], r["party_id"], text(change(r["party_id"])), text(change(r["relation_type"])),
         text(change(r["relation_start_date"])))
        for r in tables["relations"]
    ]
    _same(got, want)


def test_event_keys_and_row_messages(spark, folder, tables):
    got = [tuple(r) for r in records.event_keys(spark, folder).collect()]
    want = [(a["account_id"], text([{"keyField": "contractIdentifier", "keyValue": a["account_id"]}]))
            for a in tables["accounts"]]
    _same(got, want)
    got = [tuple(r) for r in records.account_rows_as_messages(spark, folder).collect()]
    _same(got, [(a["account_id"], text(a)) for a in tables["accounts"]])


def test_event_payload(spark, folder, tables, relations_by_account):
    got = [(r.account_id, _canonical_payload(r.payload)) for r in records.event_payloads(spark, folder).collect()]
    want = [(a["account_id"], _canonical_payload(text(_payload(a, relations_by_account))))
            for a in tables["accounts"]]
    _same(got, want)


def test_collect_children_and_denormalize(spark, folder, tables, relations_by_account):
    got = [(r.account_id, _canonical_payload('{"partyRelations":' + r.relations + "}"), r.elements)
           for r in nesting.relations_by_account(spark, folder).collect()]
    want = [(k, _canonical_payload(text({"partyRelations": v})), len(v)) for k, v in relations_by_account.items()]
    _same(got, want)
    got = [
        (r.account_id,
         None if r.partyRelations is None else _canonical_payload('{"partyRelations":' + r.partyRelations + "}"),
         r.elements)
        for r in nesting.account_documents(spark, folder).collect()
    ]
    want = []
    for a in tables["accounts"]:
        rel = relations_by_account.get(a["account_id"]) if a["account_id"] is not None else None
        want.append((a["account_id"], None if rel is None else _canonical_payload(text({"partyRelations": rel})),
                     None if rel is None else len(rel)))
    _same(got, want)
