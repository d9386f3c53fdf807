"""Random landed lines: Spark's validation and parsing agree with Python's csv module.

The lines are made up for the test; many are deliberately malformed.
"""

from __future__ import annotations

import csv
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changefeed import schemas
from changefeed.operators import feed_lines as fl

FILE = "landing/relations/load_date=2026-12-01/made-up.csv"
HEADER = ",".join(schemas.column_names(schemas.RELATIONS_DDL))
TYPES = [f.dataType.simpleString() for f in schemas.RELATIONS.fields]
TS = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})")

TEXT = st.text(alphabet='ab ,"-1T:.Zé', max_size=6)
DATES = st.sampled_from(["2026-12-01", "2026-02-30", "2026-13-01", "26-12-01", "", "x"])
TIMES = st.sampled_from(["2018-03-24T13:56:45.000+05:30", "2018-03-24T08:26:45.000Z", "2018-03-24T25:00:00.000Z",
                         "2018-03-24T08:26:45Z", "2018-03-24T08:26:45.000+5:30", ""])


def _field(value: str, quoted: bool) -> str:
    return '"' + value.replace('"', '""') + '"' if quoted else value


@st.composite
def lines(draw):
    values = [draw(DATES), draw(TEXT), draw(TEXT), draw(TEXT), draw(TIMES)]
    quoted = [draw(st.booleans()) for _ in values]
    text = ",".join(_field(v, q) for v, q in zip(values, quoted))
    mutation = draw(st.sampled_from(["none", "none", "drop", "extra", "cut", "cr"]))
    if mutation == "drop":
        text = text.rsplit(",", 1)[0]
    elif mutation == "extra":
        text += "," + draw(TEXT)
    elif mutation == "cut" and text:
        text = text[: draw(st.integers(0, len(text) - 1))]
    elif mutation == "cr":
        text += "\r"
    return text


def _expected(line: str):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return None
    try:
        rows = list(csv.reader([text], strict=True))
    except csv.Error:
        return (False, None)
    fields = rows[0] if rows else [""]
    if len(fields) != len(TYPES):
        return (False, None)
    values = []
    for value, kind in zip(fields, TYPES):
        if value == "":
            values.append(None)
            continue
        if kind == "date":
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
                return (False, None)
            try:
                values.append(dt.date.fromisoformat(value))
            except ValueError:
                return (False, None)
        elif kind == "timestamp":
            if not TS.fullmatch(value):
                return (False, None)
            try:
                stamp = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
            except ValueError:
                return (False, None)
            values.append(stamp.astimezone(dt.timezone.utc).replace(tzinfo=None))
        else:
            values.append(value)
    return (True, tuple(values))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines(), min_size=1, max_size=25))
def test_validation_and_parsing_match_python_csv(spark, generated):
    rows = [(FILE, 1, HEADER)] + [(FILE, i + 2, line) for i, line in enumerate(generated)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    validated = fl.validate_lines(df)
    got_valid = {r.line_no: r.valid for r in validated.collect()}
    parsed = {r.line_no: tuple(r)[2:] for r in fl.parse_valid_lines(validated, "relations",
                                                                    schemas.RELATIONS_DDL).collect()}
    for i, line in enumerate(generated):
        expected = _expected(line)
        if expected is None:
            assert i + 2 not in got_valid
            continue
        assert got_valid[i + 2] == expected[0], line
        if expected[0]:
            assert parsed[i + 2] == expected[1], line
