"""Compact JSON text, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of every JSON document: timestamps as UTC instants with milliseconds
# (2018-03-24T08:26:45.000Z), dates as yyyy-MM-dd, null fields left out.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def compact_json(value: Column | str) -> Column:
    """JSON text of a struct, array or map column; null fields are omitted, ``[]`` and ``{}`` kept."""
    return F.to_json(F.col(value) if isinstance(value, str) else value, JSON_OPTIONS)


def parse_json(text: Column | str, schema) -> Column:
    """Parse JSON text under ``schema``; missing keys are null and unknown keys ignored."""
    return F.from_json(F.col(text) if isinstance(text, str) else text, schema, JSON_OPTIONS)


def utf8_bytes(text: Column | str) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(F.col(text) if isinstance(text, str) else text)
