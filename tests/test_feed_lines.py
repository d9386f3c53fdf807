"""Landed feed files: header checks, line validation and typed parsing.

The Spark results are compared with a line-by-line check written with Python's
``csv`` module over the stored ``feed_lines`` tables, and with hand-made lines.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from changefeed.operators.feed_lines import split_fields
from changefeed import schemas
from changefeed.operators import feed_lines as fl
from changefeed.plans import feeds
from datasets import data_dir, odd_dir

HEADERS = {f: ",".join(schemas.column_names(d)) for f, d in schemas.ENTITY_DDL.items()}
TS = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})")


def _feed(file_name):
    m = re.match(r"landing/([^/]+)/", file_name)
    return m.group(1) if m else ""


def _strip_cr(text):
    return text[:-1] if text.endswith("\r") else text


def _split(text):
    """Fields of one line read by Python's csv module in strict mode, or None when it is malformed."""
    try:
        rows = list(csv.reader([text], strict=True))
    except csv.Error:
        return None
    return rows[0] if rows else [""]


def _typed_ok(value, data_type):
    kind = data_type.simpleString()
    if value == "" or kind == "string":
        return True
    if kind == "date":
        try:
            return re.fullmatch(r"\d{4}-\d{2}-\d{2}", value) and bool(dt.date.fromisoformat(value))
        except ValueError:
            return False
    if kind == "timestamp":
        if not TS.fullmatch(value):
            return False
        try:
            dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
            return True
        except ValueError:
            return False
    if kind == "tinyint":
        return bool(re.fullmatch(r"[+-]?\d+", value)) and -128 <= int(value) <= 127
    raise AssertionError(kind)


def _expected(folder):
    rows = pq.read_table(os.path.join(folder, "feed_lines.parquet")).to_pylist()
    header_ok = {}
    for r in rows:
        if r["line_no"] == 1:
            text = r["line"][1:] if r["line"].startswith("\ufeff") else r["line"]
            header_ok[r["file_name"]] = _strip_cr(text) == HEADERS.get(_feed(r["file_name"]))
    valid = {}
    for r in rows:
        text = _strip_cr(r["line"])
        if r["line_no"] == 1 or text == "":
            continue
        feed = _feed(r["file_name"])
        ok = header_ok.get(r["file_name"], False) and feed in schemas.ENTITY_DDL
        if ok:
            fields = _split(text)
            types = schemas.entity_schema(feed).fields
            ok = fields is not None and len(fields) == len(types) and all(
                _typed_ok(v, t.dataType) for v, t in zip(fields, types)
            )
        valid[(r["file_name"], r["line_no"])] = bool(ok)
    return header_ok, valid


@pytest.mark.parametrize("folder", [odd_dir(), data_dir("sf0.01")], ids=["odd", "sf0.01"])
def test_validation_matches_python_csv(spark, folder):
    header_ok, valid = _expected(folder)
    got_headers = {r.file_name: r.header_ok for r in feeds.feed_header_check(spark, folder).collect()}
    assert got_headers == header_ok
    got = {(r.file_name, r.line_no): r.valid for r in feeds.feed_line_validation(spark, folder).collect()}
    assert got == valid


def test_parsed_lines_and_quarantine(spark, scratch):
    # Landed lines made up for the test, several of them deliberately malformed.
    lines = spark.createDataFrame(
        [
            ("landing/relations/load_date=2026-12-01/a.csv", 1, "\ufeff" + HEADERS["relations"] + "\r"),
            ("landing/relations/load_date=2026-12-01/a.csv", 2, '2026-12-01,0012,"00""9,9",F-N,2018-03-24T13:56:45.000+05:30\r'),
            ("landing/relations/load_date=2026-12-01/a.csv", 3, '2026-12-01,"",  ,f-n,'),
            ("landing/relations/load_date=2026-12-01/a.csv", 4, "2026-02-30,1,2,F-N,"),
            ("landing/relations/load_date=2026-12-01/a.csv", 5, '2026-12-01,"1,2,F-N,'),
            ("landing/relations/load_date=2026-12-01/a.csv", 6, "\r"),
            ("landing/relations/load_date=2026-12-01/a.csv", 7, "2026-12-01,1,2,F-N,2018-03-24T25:00:00.000Z"),
            ("landing/accounts/load_date=2026-12-01/b.csv", 1, HEADERS["accounts"].replace("account_id,source_sys",
                                                                                        "source_sys,account_id")),
            ("landing/accounts/load_date=2026-12-01/b.csv", 2, "2026-12-01,1,1,COR,,A,,EIN,X,B,C"),
        ],
        "file_name string, line_no bigint, line string",
    )
    validated = fl.validate_lines(lines)
    flags = {r.line_no: r.valid for r in validated.where("feed = 'relations'").collect()}
    assert flags == {2: True, 3: True, 4: False, 5: False, 7: False}
    assert [r.valid for r in validated.where("feed = 'accounts'").collect()] == [False]
    parsed = {r.line_no: r for r in fl.parse_valid_lines(validated, "relations", schemas.RELATIONS_DDL).collect()}
    assert parsed[2].account_id == "0012" and parsed[2].party_id == '00"9,9'
    assert parsed[2].relation_start_date == dt.datetime(2018, 3, 24, 8, 26, 45)
    assert parsed[3].account_id is None and parsed[3].party_id == "  " and parsed[3].relation_type == "f-n"
    landed = feeds.land_feed_lines(spark, lines, f"{scratch}/tables", f"{scratch}/quarantine", f"{scratch}/work")
    assert landed.where("valid").count() == 2
    assert spark.read.parquet(f"{scratch}/tables/relations").count() == 2
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 4


def test_fields_of_any_length(spark):
    # Made-up lines with a very long quoted field, closed and unclosed.
    long_field = "x" * 1_000_000
    lines = spark.createDataFrame([(1, f'a,"{long_field}",c'), (2, f'a,"{long_field},c')], "n int, text string")
    rows = {r.n: r for r in split_fields(lines, "text", 3).collect()}
    assert rows[1]._well_formed and rows[1]._values == ["a", long_field, "c"]
    assert not rows[2]._well_formed
