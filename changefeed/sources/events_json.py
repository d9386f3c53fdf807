"""Reading published account events back from JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.functions.json import JSON_OPTIONS
from changefeed.schemas import CONTRACT_EVENT


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, parsed under the nested event schema.

    Keys missing from a line read as null and keys the schema does not name are ignored.
    """
    return spark.read.options(**JSON_OPTIONS).schema(CONTRACT_EVENT).json(path)


def event_summary(events: DataFrame) -> DataFrame:
    """Per event: account id, relation and addressed-relation counts, titles, tax id, start.

    Counts of an absent ``partyRelations`` are null, never 0; an empty title array is 0.
    """
    relations = F.col("payload.partyRelations")
    has_address = F.filter(relations, lambda r: r["partyAddress"].isNotNull())
    titles = F.col("payload.contractTitle.newValue")
    return events.select(
        F.col("payload.contractIdentifier.newValue").alias("account_id"),
        F.when(relations.isNotNull(), F.size(relations)).cast("int").alias("relations"),
        F.when(relations.isNotNull(), F.size(has_address)).cast("int").alias("addressed"),
        F.when(titles.isNotNull(), F.size(titles)).cast("int").alias("titles"),
        F.col("payload.taxIdentifier.newValue.taxId").alias("tax_id"),
        F.col("payload.contractStartDateTime.newValue").cast("timestamp").alias("start"),
    )
