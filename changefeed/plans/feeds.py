"""Landed feed files: header checks, line validation, typed parsing and landing.

The landed files arrive as the ``feed_lines`` table: one row per line of each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed import schemas
from changefeed.config import scratch_folder, stored
from changefeed.operators import feed_lines as fl
from changefeed.plans.account_events import contract_messages
from changefeed.sinks.kafka import KafkaTopic, Writer, publish, write_to_topic
from changefeed.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def feed_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: whether line 1 is its feed's header, and its number of lines."""
    return fl.header_check(_lines(spark, folder))


def land_feed_lines(
    spark: SparkSession,
    lines: DataFrame,
    tables_folder: str,
    quarantine_path: str,
    work_folder: str,
) -> DataFrame:
    """Validate landed lines, append valid rows to each feed's table and bad lines to a quarantine.

    Bad lines never fail the run. The validated lines are written once to
    ``work_folder`` (a table on shared storage, which also cuts the lineage), and the
    typed tables, the quarantine and the returned frame are all read from it, so the
    lines are split and checked only once. That table is partitioned by feed and verdict,
    so each later step reads only its own lines. Each feed's table lives at
    ``tables_folder/<feed>``, partitioned by delivery day so that reading one day lists
    and scans only that day's folder; its rows are first brought together by day, in
    partitions of the session's advisory size, so a day has few files. Returns the
    validated lines as written, with a null feed for files of no known feed folder.
    """
    checked = fl.validate_lines(lines)
    checked.write.mode("overwrite").partitionBy("feed", "valid").parquet(work_folder)
    validated = spark.read.schema(checked.schema).parquet(work_folder).select(*checked.columns)
    for feed, ddl in schemas.ENTITY_DDL.items():
        rows = fl.parse_valid_lines(validated, feed, ddl).select(*schemas.column_names(ddl))
        rows.hint("rebalance", "load_date").write.mode("append").partitionBy("load_date").parquet(f"{tables_folder.rstrip('/')}/{feed}")
    fl.quarantined_lines(validated).write.mode("append").parquet(quarantine_path)
    return validated


def _landed(spark: SparkSession, folder: str, feed: str | None = None) -> DataFrame:
    """Land the feed lines of ``folder`` (one feed's files, or all) under a fresh scratch folder."""
    lines = _lines(spark, folder)
    if feed is not None:
        lines = lines.where(F.col("file_name").startswith(f"landing/{feed}/"))
    root = scratch_folder(spark, "landed-feeds")
    return land_feed_lines(spark, lines, f"{root}/tables", f"{root}/quarantine", f"{root}/validated")


def feed_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-blank data line: whether it is a valid row of its feed.

    Valid rows are appended to their feed's table and bad lines to a quarantine table
    on the way.
    """
    return _landed(spark, folder).select("file_name", "line_no", "valid")


def _parsed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return fl.parse_valid_lines(_landed(spark, folder, feed), feed, schemas.ENTITY_DDL[feed])


def parsed_accounts_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines of the accounts files as typed accounts rows, also appended to the accounts table."""
    return _parsed(spark, folder, "accounts")


def parsed_relations_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines of the relations files as typed relations rows, also appended to the relations table."""
    return _parsed(spark, folder, "relations")


def parsed_addresses_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines of the addresses files as typed addresses rows, also appended to the addresses table."""
    return _parsed(spark, folder, "addresses")


def publish_landed_events(
    spark: SparkSession,
    lines: DataFrame,
    folder: str,
    topic: KafkaTopic,
    api_key: str | None = None,
    api_secret: str | None = None,
    *,
    event_type: str,
    write: Writer = write_to_topic,
) -> DataFrame:
    """Carry landed lines to a topic: check, quarantine, type, nest and publish them as account events.

    The lines' tables and the quarantine lie in ``folder``. Returns the messages as they
    were handed to ``write``: one for each valid accounts line with the active flag 1.
    """
    validated = land_feed_lines(spark, lines, f"{folder}/tables", f"{folder}/quarantine", f"{folder}/validated")
    rows = [fl.parse_valid_lines(validated, feed, ddl).select(*schemas.column_names(ddl)) for feed, ddl in schemas.ENTITY_DDL.items()]
    messages = stored(contract_messages(*rows, event_type=event_type), "messages")
    publish(messages, topic, api_key, api_secret, write=write)
    return messages
