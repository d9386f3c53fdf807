"""Values of the event parts, and of the jobs that publish, store, measure and compare events."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F
from changefeed.plans import records
from changefeed.tables import read_table
from datasets import data_dir

FOLDER = data_dir("sf0.001")


def _body(value: str) -> str:
    event = json.loads(value)
    del event["eventHeader"]
    event["payload"]["partyRelations"] = sorted(
        json.dumps(r, sort_keys=True) for r in event["payload"].get("partyRelations", [])
    )
    return json.dumps(event, sort_keys=True)


def test_every_header_has_its_own_id_and_the_run_time(spark):
    rows = records.event_headers(spark, FOLDER).collect()
    assert len({r.eventIdentifier for r in rows}) == len(rows) == read_table(spark, FOLDER, "accounts").count()
    assert all(str(uuid.UUID(r.eventIdentifier)) == r.eventIdentifier for r in rows)
    assert {(r.eventType, r.majorSchemaVersion, r.minorSchemaVersion) for r in rows} == {("Contract", 1, 0)}
    [at] = {r.eventDateTime for r in rows}
    now = spark.sql("SELECT unix_timestamp() AS s").first().s
    then = spark.range(1).select(F.unix_timestamp(F.lit(at), "yyyy-MM-dd'T'HH:mm:ssxxxx").alias("s")).first().s
    assert 0 <= now - then < 600
