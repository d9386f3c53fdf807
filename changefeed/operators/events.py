"""Event envelopes and keyed JSON messages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.functions.json import compact_json
from changefeed.functions.records import key_pairs

# Header time format: seconds and a +hhmm offset of the session time zone.
HEADER_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssxxxx"


def run_time() -> Column:
    """The query's start time, formatted for the header; equal on every row."""
    return F.date_format(F.current_timestamp(), HEADER_TIME_FORMAT)


def random_event_id() -> Column:
    """A fresh random UUID per row."""
    return F.expr("uuid()")


def fixed_time(at) -> Column:
    """A given run time (``datetime`` or ISO text) formatted for the header in UTC."""
    if isinstance(at, str):
        at = datetime.fromisoformat(at.replace("Z", "+00:00"))
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    return F.lit(at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+0000"))


def event_header(
    event_type: str,
    event_id: Column | None = None,
    event_time: Column | None = None,
    major_version: int = 1,
    minor_version: int = 0,
) -> Column:
    """``{eventIdentifier, eventType, majorSchemaVersion, minorSchemaVersion, eventDateTime}``.

    By default the id is a random UUID per row and the time is the query's start time.
    Pass ``event_id`` and ``event_time`` to make reruns byte-identical.
    """
    return F.struct(
        (event_id if event_id is not None else random_event_id()).alias("eventIdentifier"),
        F.lit(event_type).alias("eventType"),
        F.lit(major_version).cast("int").alias("majorSchemaVersion"),
        F.lit(minor_version).cast("int").alias("minorSchemaVersion"),
        (event_time if event_time is not None else run_time()).alias("eventDateTime"),
    )


def event_keys(keys: Sequence[tuple[str, Column | str]]) -> Column:
    """The business keys as ``[{keyField, keyValue}, ...]``."""
    return key_pairs(keys, "keyField", "keyValue")


def event_payload(fields: Sequence[Column]) -> Column:
    """One struct holding the given (already aliased) fields, in order."""
    return F.struct(*fields)


def event_envelope(docs: DataFrame, header: Column, keys: Column, payload: Column,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Turn each document row into ``(eventHeader, keys, payload)``, after any ``keep`` columns."""
    return docs.select(*keep, header.alias("eventHeader"), keys.alias("keys"), payload.alias("payload"))


def keyed_json_messages(df: DataFrame, key: Column | str) -> DataFrame:
    """``(key, value)`` messages: the key column as text and the whole row as compact JSON.

    Null fields are left out of the value; a null key stays null.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    return df.select(
        key_col.cast("string").alias("key"),
        compact_json(F.struct(*[F.col(f"`{c}`").alias(c) for c in df.columns])).alias("value"),
    )
