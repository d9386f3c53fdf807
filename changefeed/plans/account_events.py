"""The account event job: three flat feeds in, one keyed JSON change event per account out.

Plan shape (checked with ``explain``): relations and addresses meet on ``party_id``
(shuffled on party and salt bucket, or with the addresses broadcast when Spark measures
them small); the joined rows are shuffled once on (``account_id``, bucket) with a
map-side partial collect; the accounts, carrying raw columns only, are shuffled the same
way into a sort-merge join that reuses that partitioning. Hot parties and accounts are
found from a sample and spread over buckets (``operators.skew``). Everything after the
join, change records, envelope and JSON text, is one projection in whole-stage codegen.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed import schemas
from changefeed.config import stored
from changefeed.functions.ids import row_uuid
from changefeed.functions.json import compact_json
from changefeed.operators.accounts import contract_documents, contract_events, filter_active
from changefeed.operators.events import fixed_time
from changefeed.sinks.kafka import KafkaTopic, Writer, publish, write_to_topic
from changefeed.sources.entities import load_entity

ACCOUNT_COLUMNS = schemas.column_names(schemas.ACCOUNTS_DDL)
EVENT_ID_COLUMN = "_event_id"


def for_load_date(df: DataFrame, load_date) -> DataFrame:
    """Rows of one delivery day; the predicate reaches the scan."""
    return df.where(F.col("load_date") == F.lit(load_date).cast("date"))


def contract_event_rows(
    accounts: DataFrame,
    relations: DataFrame,
    addresses: DataFrame,
    *,
    event_type: str,
    active_only: bool = True,
    load_date=None,
    run_at: datetime | str | None = None,
    same_day: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``account_id`` plus ``(eventHeader, keys, payload)`` for each accounts row.

    ``active_only`` keeps accounts whose flag is 1. ``load_date`` restricts all three
    feeds to one delivery day. ``same_day`` gives each account row only the relations
    and addresses delivered on its own day, for many days in one job. ``run_at`` makes
    the output reproducible: the header time becomes that instant in UTC and the event
    id a UUID of the account row's values. ``keep`` names accounts columns to leave beside
    the event.
    """
    if load_date is not None:
        accounts, relations, addresses = (for_load_date(d, load_date) for d in (accounts, relations, addresses))
    if active_only:
        accounts = filter_active(accounts)
    event_id: Column | None = None
    event_time: Column | None = None
    by = ("load_date",) if same_day else ()
    carried = tuple(c for c in keep if c not in by)
    if run_at is not None:
        accounts = accounts.withColumn(EVENT_ID_COLUMN, row_uuid(ACCOUNT_COLUMNS))
        carried = (*carried, EVENT_ID_COLUMN)
        event_id = F.col(EVENT_ID_COLUMN)
        event_time = fixed_time(run_at)
    docs = contract_documents(accounts, relations, addresses, carried, by)
    return contract_events(docs, event_type, event_id, event_time, keep)


def contract_messages(
    accounts: DataFrame,
    relations: DataFrame,
    addresses: DataFrame,
    *,
    event_type: str,
    active_only: bool = True,
    load_date=None,
    run_at: datetime | str | None = None,
    same_day: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``(key, value)``: the account id and the event as compact JSON, one per accounts row.

    ``keep`` names accounts columns to leave beside them.
    """
    events = contract_event_rows(
        accounts,
        relations,
        addresses,
        event_type=event_type,
        active_only=active_only,
        load_date=load_date,
        run_at=run_at,
        same_day=same_day,
        keep=keep,
    )
    return events_to_messages(events, keep)


def events_to_messages(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(key, value)`` per event, and any ``keep`` columns after them."""
    return events.select(
        F.col("account_id").alias("key"),
        compact_json(F.struct("eventHeader", "keys", "payload")).alias("value"),
        *keep,
    )


def csv_feed_messages(
    spark,
    accounts_csv: str,
    relations_csv: str,
    addresses_csv: str,
    *,
    event_type: str,
    keep_empty_strings: bool = True,
    multi_line: bool = False,
    **options,
) -> DataFrame:
    """The event job over three CSV folders read strictly under their declared schemas.

    A malformed row or a header out of schema order fails the run. By default a quoted
    empty field keeps its empty string, so an empty title stays a present title line.
    Each feed is parsed once, here, into a typed table under the checkpoint folder; the
    event job reads only the columns it needs from there. ``multi_line`` allows line
    breaks inside quoted values.
    """
    feeds = [
        stored(
            load_entity(
                spark, entity, csv_path=path, keep_empty_strings=keep_empty_strings, multi_line=multi_line
            ),
            f"{entity}-feed",
        )
        for entity, path in (("accounts", accounts_csv), ("relations", relations_csv), ("addresses", addresses_csv))
    ]
    return contract_messages(*feeds, event_type=event_type, **options)


def catalog_feed_messages(
    spark,
    database: str,
    *,
    accounts_table: str = "accounts",
    relations_table: str = "relations",
    addresses_table: str = "addresses",
    event_type: str,
    **options,
) -> DataFrame:
    """The event job over three catalog tables of ``database``, each entity from its own table."""
    feeds = [
        load_entity(spark, entity, database=database, table=table)
        for entity, table in (
            ("accounts", accounts_table),
            ("relations", relations_table),
            ("addresses", addresses_table),
        )
    ]
    return contract_messages(*feeds, event_type=event_type, **options)


def publish_csv_feeds(
    spark,
    accounts_csv: str,
    relations_csv: str,
    addresses_csv: str,
    topic: KafkaTopic,
    api_key: str | None = None,
    api_secret: str | None = None,
    *,
    event_type: str,
    write: Writer = write_to_topic,
    **options,
) -> None:
    """Read the three CSV feeds, build the account events and publish them to ``topic``.

    ``write`` receives the messages and the connection options; by default it sends them
    with Spark's Kafka connector. ``options`` are those of ``csv_feed_messages``.
    """
    messages = csv_feed_messages(spark, accounts_csv, relations_csv, addresses_csv, event_type=event_type, **options)
    publish(messages, topic, api_key, api_secret, write=write)
