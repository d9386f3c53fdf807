"""Column-level builders: change records, nesting, JSON text and identifiers."""

from changefeed.functions.ids import row_uuid, uuid5
from changefeed.functions.json import JSON_OPTIONS, compact_json, parse_json, utf8_bytes
from changefeed.functions.records import (
    INSERT,
    change_record,
    key_pairs,
    nest_columns,
    tagged_lines,
    typed_null,
)

__all__ = [
    "INSERT",
    "JSON_OPTIONS",
    "change_record",
    "compact_json",
    "key_pairs",
    "nest_columns",
    "parse_json",
    "row_uuid",
    "tagged_lines",
    "typed_null",
    "utf8_bytes",
    "uuid5",
]
