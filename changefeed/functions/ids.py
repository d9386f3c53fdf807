"""Deterministic identifiers, so a rerun writes byte-identical messages."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from changefeed.functions.json import compact_json

# Namespace of the name-based (version 5) event identifiers; any fixed UUID works,
# this one is the RFC 4122 URL namespace.
EVENT_NAMESPACE = uuid.NAMESPACE_URL


def uuid5(name: Column, namespace: uuid.UUID = EVENT_NAMESPACE) -> Column:
    """RFC 4122 version 5 UUID of a UTF-8 string column, in canonical lower-case form.

    Equal to Python's ``uuid.uuid5(namespace, name)``; computed on the JVM with ``sha1``.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace.hex)), F.encode(name, "UTF-8")))
    variant = F.lower(F.hex((F.conv(F.substring(digest, 17, 1), 16, 10).cast("int") % 4) + 8))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )


def row_uuid(columns: Sequence[str]) -> Column:
    """A UUID that depends only on the values of ``columns`` of the row.

    Equal rows give equal ids and different rows different ids: the name hashed is the
    compact JSON of all the columns, which differs whenever any value differs.
    """
    return uuid5(compact_json(F.struct(*[F.col(c) for c in columns])))
