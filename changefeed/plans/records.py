"""Jobs over a folder of feed tables that show each building block on its own.

Each function takes ``(spark, folder)``, reads the tables it needs from ``folder``
and returns a lazy DataFrame. Nested values are returned as compact JSON text, the
form consumers see on the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.functions.json import compact_json
from changefeed.functions.records import change_record
from changefeed.operators import accounts as acc
from changefeed.operators.events import event_header, keyed_json_messages
from changefeed.plans.account_events import contract_event_rows
from changefeed.tables import read_feeds, read_table

# Event type used by the jobs that publish or inspect account events.
CONTRACT_EVENT_TYPE = "Contract"


def filter_active(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts rows whose active flag is 1, every column unchanged."""
    return acc.filter_active(read_table(spark, folder, "accounts"))


def active_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of active accounts rows, as one row ``active``."""
    return acc.active_count(read_table(spark, folder, "accounts"))


def change_records(spark: SparkSession, folder: str) -> DataFrame:
    """A string, a timestamp and a struct attribute of each account wrapped as change records."""
    return read_table(spark, folder, "accounts").select(
        "account_id",
        compact_json(change_record("branch_code")).alias("branch"),
        compact_json(change_record("account_start_date")).alias("start"),
        compact_json(change_record(acc.tax_identifier())).alias("tax"),
    )


def title_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's legal titles as an ordered array of tagged lines."""
    return read_table(spark, folder, "accounts").select(
        "account_id", compact_json(acc.contract_title()).alias("lines")
    )


def nested_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Each address row's six columns packed into one renamed struct."""
    return read_table(spark, folder, "addresses").select(
        "party_id", compact_json(acc.address_value()).alias("address")
    )


def account_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's id with its six attributes as insert change records."""
    changes = acc.account_changes(read_table(spark, folder, "accounts"))
    return changes.select("account_id", *[compact_json(c).alias(c) for c in acc.ACCOUNT_ATTRIBUTES])


def address_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each party id with its whole address as one insert change record."""
    changes = acc.address_changes(read_table(spark, folder, "addresses"))
    return changes.select("party_id", compact_json("partyAddress").alias("partyAddress"))


def relation_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each relation's ids with change records of the party, its role and its start."""
    changes = acc.relation_changes(read_table(spark, folder, "relations"))
    fields = ("partyIdentifier", "partyRelationshipType", "partyRelationStartDateTime")
    return changes.select("account_id", "party_id", *[compact_json(c).alias(c) for c in fields])


def event_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each account row's event header: a random id, the type, version 1.0 and the run time."""
    header = event_header(CONTRACT_EVENT_TYPE).alias("h")
    return read_table(spark, folder, "accounts").select("account_id", header).select("account_id", "h.*")


def event_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each account row's business keys as field name and value pairs."""
    return read_table(spark, folder, "accounts").select(
        "account_id", compact_json(acc.contract_keys()).alias("keys")
    )


def _all_events(spark: SparkSession, folder: str) -> DataFrame:
    accounts, relations, addresses = read_feeds(spark, folder)
    return contract_event_rows(
        accounts, relations, addresses, event_type=CONTRACT_EVENT_TYPE, active_only=False
    )


def event_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Each account row's payload: the wrapped id, six attributes and nested relations."""
    return _all_events(spark, folder).select("account_id", compact_json("payload").alias("payload"))


def event_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Each account row as an event of header, keys and payload, each as JSON."""
    return _all_events(spark, folder).select(
        "account_id",
        compact_json("eventHeader").alias("eventHeader"),
        compact_json("keys").alias("keys"),
        compact_json("payload").alias("payload"),
    )


def account_rows_as_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each accounts row as a message keyed by its id, the whole row as JSON."""
    return keyed_json_messages(read_table(spark, folder, "accounts"), F.col("account_id"))


# Reference SQL (DuckDB, tables as views under their names) for the plain-column jobs.

FILTER_ACTIVE_SQL = "SELECT * FROM accounts WHERE active_ind = 1"

ACTIVE_COUNT_SQL = "SELECT count(*) FILTER (WHERE active_ind = 1) AS active FROM accounts"
