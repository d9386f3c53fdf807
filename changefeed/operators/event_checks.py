"""Checks on published events: read them back, compare two runs, size them.

All of these take ``(key, value)`` message frames, the consumer's view of the topic,
so they work the same on messages read back from a topic, a folder or a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed.functions.hashing import topic_partition
from changefeed.functions.json import JSON_OPTIONS, compact_json, parse_json, utf8_bytes
from changefeed.schemas import CONTRACT_EVENT, CONTRACT_PAYLOAD

# Default largest message a broker accepts (message.max.bytes), in bytes.
DEFAULT_MAX_MESSAGE_BYTES = 1_000_000


def parsed_events(messages: DataFrame) -> DataFrame:
    """``key`` plus ``event``, the value parsed under the nested event schema."""
    return messages.select("key", parse_json("value", CONTRACT_EVENT).alias("event"))


def _new_value(data_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("newValue", data_type)])


# Only the parts of an event that the relation view reads; the reader skips the rest.
_RELATION_PARTS = T.StructType(
    [
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField(
                        "partyRelations",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("partyIdentifier", _new_value(T.StringType())),
                                    T.StructField("partyRelationshipType", _new_value(T.StringType())),
                                    T.StructField("partyRelationStartDateTime", _new_value(T.TimestampType())),
                                    T.StructField(
                                        "partyAddress",
                                        _new_value(T.StructType([T.StructField("addressPostalCode", T.StringType())])),
                                    ),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)


def relation_rows(messages: DataFrame) -> DataFrame:
    """One flat row per ``partyRelations`` element of each message: the consumer's view."""
    events = messages.select("key", parse_json("value", _RELATION_PARTS).alias("event"))
    exploded = events.select("key", F.explode("event.payload.partyRelations").alias("r"))
    return exploded.select(
        F.col("key").alias("account_id"),
        F.col("r.partyIdentifier.newValue").alias("party_id"),
        F.col("r.partyRelationshipType.newValue").alias("relation_type"),
        F.col("r.partyRelationStartDateTime.newValue").cast("timestamp").alias("relation_start_date"),
        F.col("r.partyAddress.newValue.addressPostalCode").alias("postal_code"),
    )


def json_roundtrip_summary(messages: DataFrame) -> DataFrame:
    """One row: ``messages`` and how many values are ``identical`` after parse and re-write."""
    rewritten = compact_json(parse_json("value", CONTRACT_EVENT))
    return messages.agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.count(F.when(rewritten == F.col("value"), True)).cast("bigint").alias("identical"),
    )


# The parts of an event that a comparison reads, each nested value kept as its JSON text:
# Spark's JSON reader returns an object or array as compact text when the schema says string.
_BODY_PARTS = T.StructType(
    [
        T.StructField("keys", T.StringType()),
        T.StructField(
            "payload",
            T.StructType(
                [T.StructField(f.name, T.StringType()) for f in CONTRACT_PAYLOAD.fields if f.name != "partyRelations"]
                + [T.StructField("partyRelations", T.ArrayType(T.StringType()))]
            ),
        ),
    ]
)


def event_body(messages: DataFrame) -> Column:
    """A message's comparable body: key, keys and payload, with relations in a canonical order.

    The header is left out; ``partyRelations`` elements are sorted by their text, so that
    arrays holding the same elements the same number of times compare equal. Nested
    values stay JSON text, so no message is rebuilt as nested rows.
    """
    parts = F.from_json(F.col("value"), _BODY_PARTS, JSON_OPTIONS)
    payload = parts["payload"]
    fields = [payload[f.name].alias(f.name) for f in _BODY_PARTS["payload"].dataType.fields
              if f.name != "partyRelations"]
    relations = F.sort_array(payload["partyRelations"]).alias("partyRelations")
    return compact_json(F.struct(F.col("key").alias("key"), parts["keys"].alias("keys"), *fields, relations))


def message_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Bodies whose number of copies differs between two message sets.

    One row per differing body: ``key``, ``side`` (``left_only`` when the left has more
    copies) and ``copies``, the absolute difference. Bodies are grouped by a SHA-256 of
    their text, so the shuffle carries 32 bytes per body instead of the whole event, and
    copies are summed map-side first.
    """
    both = left.select("key", "value", F.lit(True).alias("_left")).unionByName(
        right.select("key", "value", F.lit(False).alias("_left"))
    )
    return membership_diff(both, F.col("_left"), ~F.col("_left"))


def membership_diff(messages: DataFrame, in_left: Column, in_right: Column) -> DataFrame:
    """``message_diff`` of two sets drawn from the same messages, which are computed only once.

    ``in_left`` and ``in_right`` say whether a message belongs to each set; null means no.
    """
    counts = (
        messages.select(
            "key",
            F.sha2(event_body(messages), 256).alias("_body"),
            F.when(in_left, 1).otherwise(0).alias("_l"),
            F.when(in_right, 1).otherwise(0).alias("_r"),
        )
        .groupBy("key", "_body")
        .agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
        .where(F.col("_l") != F.col("_r"))
    )
    return counts.select(
        "key",
        F.when(F.col("_l") > F.col("_r"), F.lit("left_only")).otherwise(F.lit("right_only")).alias("side"),
        F.abs(F.col("_l") - F.col("_r")).cast("bigint").alias("copies"),
    )


def repeated_keys(messages: DataFrame) -> DataFrame:
    """Non-null keys carried by more than one message, with how many distinct bodies they carry.

    A topic compacted by key keeps only the last message per key, so these are the events
    a keyed consumer would overwrite. Bodies are compared as in ``message_diff``.
    """
    bodies = messages.where(F.col("key").isNotNull()).select("key", F.sha2(event_body(messages), 256).alias("_body"))
    return (
        bodies.groupBy("key")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("messages"),
            F.count_distinct("_body").cast("bigint").alias("distinct_bodies"),
        )
        .where(F.col("messages") > 1)
    )


def size_quantiles(messages: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999, 1.0), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the values' UTF-8 sizes; ``1.0`` is the exact largest size.

    ``percentile_approx`` keeps a mergeable sketch per task, so the whole distribution is
    summarised without sorting or collecting the sizes; its rank error is 1/``accuracy``.
    """
    sizes = messages.select(utf8_bytes("value").alias("bytes"))
    summary = sizes.agg(
        F.percentile_approx("bytes", list(quantiles), accuracy).alias("_p"),
        F.max("bytes").alias("_max"),
        F.count(F.lit(1)).cast("bigint").alias("messages"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(float(q)).alias("q"),
                (F.col("_max") if q >= 1.0 else F.col("_p")[i]).cast("bigint").alias("bytes"),
            )
            for i, q in enumerate(quantiles)
        ]
    )
    return summary.select(F.inline(rows), "messages")


def unpublishable(messages: DataFrame, max_bytes: int = DEFAULT_MAX_MESSAGE_BYTES) -> DataFrame:
    """Messages a topic would refuse or lose: a null key, or a value over ``max_bytes``.

    Nothing is cut or split; ``bytes`` is the value's full UTF-8 length.
    """
    return quarantine(messages, max_bytes).drop("value")


def publishable(messages: DataFrame, max_bytes: int = DEFAULT_MAX_MESSAGE_BYTES) -> DataFrame:
    """The complement of ``unpublishable``: messages a topic accepts."""
    return messages.where(F.col("key").isNotNull() & (utf8_bytes("value") <= max_bytes))


def quarantine(messages: DataFrame, max_bytes: int = DEFAULT_MAX_MESSAGE_BYTES) -> DataFrame:
    """The unpublishable messages whole: ``unpublishable``'s columns plus the untouched ``value``."""
    size = utf8_bytes("value")
    reason = F.when(F.col("key").isNull(), F.lit("null_key")).when(size > max_bytes, F.lit("too_large"))
    return (
        messages.select(
            F.col("key").alias("account_id"), reason.alias("reason"), size.cast("bigint").alias("bytes"), "value"
        )
        .where(F.col("reason").isNotNull())
    )


def partition_sizes(messages: DataFrame, partitions: int) -> DataFrame:
    """Rows (partition, messages, bytes): what each partition of a topic gets under the default dealing by key.

    Every partition has a row, also without messages. A last row with a null partition
    holds the messages without a key, which producers may send anywhere.
    """
    sized = messages.select(
        topic_partition(F.col("key"), partitions).alias("partition"), F.lit(1).cast("long").alias("messages"),
        (F.coalesce(utf8_bytes("key"), F.lit(0)) + utf8_bytes("value")).cast("long").alias("bytes"),
    )
    none = messages.sparkSession.range(partitions + 1).select(
        F.when(F.col("id") < partitions, F.col("id")).cast("int").alias("partition"),
        F.lit(0).cast("long").alias("messages"), F.lit(0).cast("long").alias("bytes"),
    )
    return sized.unionAll(none).groupBy("partition").agg(F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes"))
