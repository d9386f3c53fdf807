"""Streaming form of the event job: feed files land day by day, and each delivery day's
events are published as its rows arrive, or once all of them have.

How it works
------------
* Each feed folder is read as a Structured Streaming file source under the feed's
  declared schema, strictly (a malformed row fails the batch). The three streams are
  unioned into one, so one checkpoint tracks progress over all feeds.
* Every micro-batch lands its rows as Parquet under
  ``state/landed/<feed>/load_date=<day>/batch=<id>``, written with dynamic partition
  overwrite: a batch replayed after a stop replaces exactly its own folders, so landing
  is idempotent. Publishing reads only the folders of the days it publishes, so the
  listing does not grow with the number of batches or days already landed.
* A day is complete when all of its rows are landed. Give ``control_totals``, a folder of
  Parquet files with one row per closed delivery day and its number of rows in each feed:
  a day is published once exactly those rows have landed, however late or in whatever
  order they come. Without it a day counts as complete when every feed has delivered a
  day more than ``lateness_days`` later. With ``on_arrival`` no day is waited for.
* Rows that arrive after their day was published publish again the messages that they
  change, and only those: of the accounts that they or their parties' relations name.
  With ``with_day`` the messages have their day, and ``latest_messages`` drops outdated ones.
* Complete days are published in one job per micro-batch: the batch event job over the
  landed rows of those days, matching relations and addresses on the delivery day.
* A day is marked published only after its messages were handed to the sink, so a
  stop in between republishes it: delivery is at least once.
* ``flush`` publishes the days still open when the input is known to be complete.
* With ``run_at`` every message is byte-identical on each publication (name-based event
  ids, a fixed header time), so consumers can drop the repeats a republished day brings.

All state lives under one folder on shared storage, never on a machine-local path.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changefeed import schemas
from changefeed.config import stored, temporary_tables
from changefeed.operators.presence import split_by_presence
from changefeed.operators.skew import spread_join
from changefeed.plans.account_events import contract_messages
from changefeed.sources.csv import CSV_DIALECT, NO_NULL_MARKER

FEEDS = ("accounts", "relations", "addresses")
Publisher = Callable[[DataFrame, int], None]
PROGRESS_DDL = "feed string, load_date date, rows long"
PUBLISHED_DDL = "load_date date, rows long, batch long"
# One row per closed delivery day: the number of its rows in each feed.
CONTROL_TOTALS_DDL = "load_date date, " + ", ".join(f"{feed} long" for feed in FEEDS)


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The ``rows`` whose delivery day and ``key`` are in ``keys``, stored with ``keep``.

    The keys that both sides have are found first, without the other columns, so that most
    rows without a match are not shuffled.
    """
    on = ["load_date", key]
    shared = keep(spread_join(rows.select(on), keys, key, "left_semi", also=["load_date"]).distinct(), "shared-keys")
    possible, _ = split_by_presence(rows, F.xxhash64(*on), shared.select(F.xxhash64(*on)))
    return keep(spread_join(possible, shared, key, "left_semi", also=["load_date"]), "rows-with-keys")


def latest_messages(topic: DataFrame) -> DataFrame:
    """The messages of ``topic`` without those that a later batch published again.

    ``topic`` has the columns ``(key, value, load_date, batch)``. An account's messages of one
    delivery day are published again together, so those of its last batch hold.
    Messages without a key are never published again.
    """
    batches = topic.groupBy("load_date", "key").agg(F.min("batch").alias("first"), F.max("batch").alias("last"))
    again = stored(batches.where("first < last AND key IS NOT NULL").select("load_date", "key", "last"), "published-again")
    at = F.xxhash64("load_date", "key")
    possible, once = split_by_presence(topic, at, again.select(at))
    latest = spread_join(possible, again, "key", also=["load_date"]).where("last IS NULL OR batch = last")
    return latest.select(*topic.columns).unionAll(once)


class IncrementalEventJob:
    """Publish each delivery day's account events as that day's feed files arrive."""

    def __init__(
        self,
        spark: SparkSession,
        landing: Mapping[str, str],
        state_folder: str,
        publish: Publisher,
        *,
        event_type: str,
        lateness_days: int = 0,
        control_totals: str | None = None,
        files_per_trigger: int | None = None,
        keep_empty_strings: bool = True,
        run_at: str | None = None,
        on_arrival: bool = False,
        with_day: bool = False,
    ) -> None:
        missing = set(FEEDS) - set(landing)
        if missing:
            raise ValueError(f"landing folders missing for {sorted(missing)}")
        self.spark = spark
        self.landing = dict(landing)
        self.state = state_folder.rstrip("/")
        self.publish = publish
        self.event_type = event_type
        self.lateness = timedelta(days=lateness_days)
        self.control_totals = control_totals
        self.files_per_trigger = files_per_trigger
        self.keep_empty_strings = keep_empty_strings
        self.run_at = run_at
        self.on_arrival = on_arrival
        self.keep = ("load_date",) if with_day else ()

    # -- state layout -------------------------------------------------------------

    def _landed(self, feed: str) -> str:
        return f"{self.state}/landed/{feed}"

    @property
    def _progress(self) -> str:
        return f"{self.state}/progress"

    @property
    def _published(self) -> str:
        return f"{self.state}/published"

    @property
    def checkpoint(self) -> str:
        return f"{self.state}/checkpoint"

    # -- the stream ---------------------------------------------------------------

    def stream(self) -> DataFrame:
        """The three feeds as one stream of ``(feed, load_date, <feed> struct)`` rows."""
        parts = []
        for feed in FEEDS:
            reader = (
                self.spark.readStream.options(**CSV_DIALECT)
                .option("mode", "FAILFAST")
                .option("enforceSchema", "false")
                .schema(schemas.entity_schema(feed))
            )
            if self.keep_empty_strings:
                reader = reader.option("nullValue", NO_NULL_MARKER)
            if self.files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
            rows = reader.csv(self.landing[feed])
            parts.append(
                rows.select(F.lit(feed).alias("feed"), "load_date", F.struct(*rows.columns).alias(feed))
            )
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part, allowMissingColumns=True)
        return union

    def start(self, available_now: bool = True) -> StreamingQuery:
        """Start (or resume from the checkpoint) the streaming query."""
        writer = self.stream().writeStream.foreachBatch(self._batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def run_available(self) -> None:
        """Process every file landed so far, then stop; progress stays in the checkpoint."""
        self.start(available_now=True).awaitTermination()

    # -- per micro-batch ----------------------------------------------------------

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            # Rows per (feed, day) of this batch: bounded by feeds x delivery days.
            summary = batch.groupBy("feed", "load_date").agg(F.count(F.lit(1)).alias("rows")).collect()
            for feed in {r.feed for r in summary}:
                (
                    batch.where(F.col("feed") == feed)
                    .select(f"{feed}.*", F.lit(batch_id).alias("batch"))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .option("compression", "zstd")
                    .partitionBy("load_date", "batch")
                    .parquet(self._landed(feed))
                )
        finally:
            batch.unpersist()
        landed = self._landed_before(spark, batch_id)
        for r in summary:
            landed[r.feed, r.load_date] = landed.get((r.feed, r.load_date), 0) + r.rows
        rows = [(feed, day, n) for (feed, day), n in landed.items()]
        spark.createDataFrame(rows, PROGRESS_DDL).coalesce(1).write.mode("overwrite").parquet(self._progress_of(batch_id))
        self._publish_ready(spark, landed, batch_id, final=self.on_arrival)

    # -- progress -----------------------------------------------------------------

    def _progress_of(self, batch_id: int) -> str:
        return f"{self._progress}/batch={batch_id}"

    def _landed_before(self, spark: SparkSession, batch_id: int) -> dict[tuple[str, date], int]:
        """Rows landed per feed and day before batch ``batch_id``.

        Each batch stores the whole state, one row per feed and day, so only the previous
        batch's file is read. A replayed batch starts from the same state again.
        """
        if batch_id == 0:
            return {}
        progress = spark.read.schema(PROGRESS_DDL).parquet(self._progress_of(batch_id - 1))
        return {(r.feed, r.load_date): r.rows for r in progress.collect()}

    def _read_state(self, spark: SparkSession, path: str, ddl: str) -> DataFrame | None:
        """A small state table, or None before anything was written there."""
        try:
            return spark.read.schema(ddl).parquet(path)
        except Exception as error:
            if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
                return None
            raise

    def _closed_days(self, spark: SparkSession, landed: Mapping[tuple[str, date], int]) -> set[date]:
        """Days whose landed rows are exactly those their control totals state."""
        totals = self._read_state(spark, self.control_totals, CONTROL_TOTALS_DDL)
        if totals is None:
            return set()
        return {
            r.load_date
            for r in totals.distinct().collect()
            if all(landed.get((feed, r.load_date), 0) == (r[feed] or 0) for feed in FEEDS)
        }

    def _complete_days(self, spark: SparkSession, landed: Mapping[tuple[str, date], int]) -> set[date]:
        if self.control_totals is not None:
            return self._closed_days(spark, landed)
        high = {feed: max((d for f, d in landed if f == feed and d is not None), default=None) for feed in FEEDS}
        if None in high.values():
            return set()
        watermark = min(high.values()) - self.lateness - timedelta(days=1)
        return {d for _, d in landed if d is not None and d <= watermark}

    def open_days(self, spark: SparkSession, landed: Mapping[tuple[str, date], int], final: bool) -> list[date]:
        """Delivery days whose rows are complete and not yet published with all their rows.

        ``landed`` holds the number of rows per feed and day. ``final`` takes every day as complete.
        """
        # Rows without a delivery day belong to no day and are never published.
        rows: dict[date, int] = {}
        for (_, day), n in landed.items():
            if day is not None:
                rows[day] = rows.get(day, 0) + n
        done = {day: mark.rows for day, mark in self._last_published(spark).items()}
        complete = set(rows) if final else self._complete_days(spark, landed)
        return sorted(d for d in complete if rows.get(d, 0) > done.get(d, 0))

    def _last_published(self, spark: SparkSession) -> dict[date, Row]:
        """For each published day its number of ``rows`` and the last ``batch`` then landed."""
        published = self._read_state(spark, self._published, PUBLISHED_DDL)
        if published is None:
            return {}
        last = published.groupBy("load_date").agg(F.max("rows").alias("rows"), F.max("batch").alias("batch"))
        return {r.load_date: r for r in last.collect()}

    def _publish_ready(
        self, spark: SparkSession, landed: Mapping[tuple[str, date], int], batch_id: int, final: bool
    ) -> list[date]:
        days = self.open_days(spark, landed, final)
        if not days:
            return []
        since = {d: m.batch for d, m in self._last_published(spark).items() if d in days and m.batch is not None}
        feeds = [self._landed_rows(spark, f, [d for d in days if (f, d) in landed and d not in since]) for f in FEEDS]
        with temporary_tables(spark) as keep:
            if since:
                changed = self._changed_rows(spark, landed, since, keep)
                feeds = [new.unionByName(again) for new, again in zip(feeds, changed)]
            messages = contract_messages(
                *feeds, event_type=self.event_type, same_day=True, run_at=self.run_at, keep=self.keep
            )
            self.publish(messages, batch_id)
        marks = [(d, sum(landed.get((f, d), 0) for f in FEEDS), batch_id) for d in days]
        spark.createDataFrame(marks, PUBLISHED_DDL).coalesce(1).write.mode("append").parquet(self._published)
        return days

    def _changed_rows(
        self,
        spark: SparkSession,
        landed: Mapping[tuple[str, date], int],
        since: Mapping[date, int],
        keep: Callable[[DataFrame, str], DataFrame],
    ) -> list[DataFrame]:
        """The rows of each feed for the accounts that changed after the batch ``since`` of their day.

        An account changes with a late row of its own, of its relations or of their parties' addresses.
        """
        accounts, relations, addresses = (
            self._landed_rows(spark, f, [d for d in since if (f, d) in landed], ("batch",)) for f in FEEDS
        )
        days_of: dict[int, list[date]] = {}
        for day, batch in since.items():
            days_of.setdefault(batch, []).append(day)
        is_late = reduce(or_, [F.col("load_date").isin(days) & (F.col("batch") > batch) for batch, days in days_of.items()])
        late = [rows.where(is_late).drop("batch") for rows in (accounts, relations, addresses)]
        accounts, relations, addresses = (rows.where(~is_late).drop("batch") for rows in (accounts, relations, addresses))
        by_party = spread_join(
            relations.select("load_date", "party_id", "account_id"),
            late[2].select("load_date", "party_id"),
            "party_id",
            "left_semi",
            also=["load_date"],
        )
        named = [rows.select("load_date", "account_id") for rows in (late[0], late[1], by_party)]
        # An account without an id has no relations, so only its own arrival publishes it.
        keys = keep(reduce(DataFrame.unionAll, named).where("account_id IS NOT NULL").distinct(), "changed-accounts")
        relations = late[1].unionAll(rows_with_keys(relations, keys, "account_id", keep))
        return [
            late[0].unionAll(rows_with_keys(accounts, keys, "account_id", keep)),
            relations,
            late[2].unionAll(rows_with_keys(addresses, relations.select("load_date", "party_id"), "party_id", keep)),
        ]

    def _landed_rows(self, spark: SparkSession, feed: str, days: list[date], also: tuple[str, ...] = ()) -> DataFrame:
        """The landed rows of ``feed`` for ``days``, reading only those days' folders.

        ``also`` may name the column ``batch``, the batch that landed each row.
        """
        schema = schemas.entity_schema(feed)
        columns = [*schema.fields, *[T.StructField(c, T.LongType()) for c in also]]
        if not days:
            return spark.createDataFrame([], T.StructType(columns))
        root = self._landed(feed)
        rows = spark.read.option("basePath", root).parquet(*[f"{root}/load_date={d.isoformat()}" for d in days])
        return rows.select(*[F.col(c.name).cast(c.dataType) for c in columns])

    def flush(self) -> list[date]:
        """Publish every day still open; call when no more rows will arrive for them."""
        batches = self._read_state(self.spark, self._progress, f"{PROGRESS_DDL}, batch long")
        last = None if batches is None else batches.agg(F.max("batch").alias("batch")).collect()[0].batch
        if last is None:
            return []
        return self._publish_ready(self.spark, self._landed_before(self.spark, last + 1), last, final=True)
