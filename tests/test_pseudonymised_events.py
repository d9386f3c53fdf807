"""Pseudonymised events, against tokens put into the plain events in Python."""

from __future__ import annotations

import hashlib
import hmac
import json

import pytest
from pyspark.sql import functions as F
from changefeed.plans.pseudonymised import pseudonymised

SECRET = "made up for this test"


def token(value):
    return None if value is None else hmac.new(SECRET.encode(), value.encode(), hashlib.sha256).hexdigest()


def comparable(key, event):
    """A message without the parts that differ from run to run, or in order."""
    del event["eventHeader"]["eventIdentifier"], event["eventHeader"]["eventDateTime"]
    relations = event["payload"].get("partyRelations")
    if relations:
        relations.sort(key=lambda r: json.dumps(r, sort_keys=True))
    return json.dumps([key, event], sort_keys=True)


def replaced(key, event):
    for pair in event["keys"]:
        if "keyValue" in pair:
            pair["keyValue"] = token(pair["keyValue"])
    payload = event["payload"]
    records = [payload["contractIdentifier"], *[r["partyIdentifier"] for r in payload.get("partyRelations", [])]]
    for record in records:
        if "newValue" in record:
            record["newValue"] = token(record["newValue"])
    for line in payload["contractTitle"].get("newValue", []):
        line["contractTitleLine"] = token(line["contractTitleLine"])
    tax = payload["taxIdentifier"].get("newValue", {})
    if "taxId" in tax:
        tax["taxId"] = token(tax["taxId"])
    for relation in payload.get("partyRelations", []):
        for field in ("addressLine1", "addressLine2", "addressPostalCode"):
            relation.get("partyAddress", {}).get("newValue", {}).pop(field, None)
    return comparable(token(key), event)


def test_plans_do_not_show_the_secret(spark):
    feed = pseudonymised(spark.range(1).select(F.lit("a").alias("account_id"), F.lit("b").alias("postal_code")), SECRET)
    assert feed.collect()[0] == (token("a"), None)
    assert SECRET not in feed._jdf.queryExecution().toString()
    assert SECRET.encode().hex() not in feed._jdf.queryExecution().toString().lower()
