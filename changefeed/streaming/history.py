"""A stored history of accounts that every delivery, late ones included, keeps correct.

The history holds one row for each version of an account, with the days on which it was
valid. A stream of accounts rows updates it batch by batch:

* A batch's accounts get their whole history anew, from the days known so far and those of
  the batch. A version keeps the delivery days it is made of, so a late row can split it.
* The result is written as the batch's own folder; of an account's histories, the one of
  the latest batch holds. A batch that is repeated after a stop replaces only its own
  folder, and as a day's state is the largest of its rows, no row can count twice.
* Every ``compact_every`` batches the whole table is written as one, so reading it takes
  that many folders at most.

Everything lies in one folder on shared storage, the stream's checkpoint too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed import schemas
from changefeed.operators.states import daily_states
from changefeed.streaming.batches import BatchTable

VALUES = [c for c in schemas.ACCOUNTS.names if c not in ("load_date", "account_id")]
HISTORY_COLUMNS = ["account_id", "valid_from", "valid_to", *VALUES]


def account_versions(accounts: DataFrame) -> DataFrame:
    """Rows (account_id, valid_from, valid_to, values..., days): the versions of each account.

    Delivery days in a row on which all values are the same make one version; ``days``
    lists them. ``valid_to`` is the next version's first day, null for the last version.
    """
    in_order = Window.partitionBy("account_id").orderBy("load_date")
    states = daily_states(accounts).withColumn("state", F.struct(*VALUES))
    states = states.withColumn("starts", ~F.lag("state").over(in_order).eqNullSafe(F.col("state")))
    versions = (
        states.withColumn("version", F.count(F.when(F.col("starts"), 1)).over(in_order))
        .groupBy("account_id", "version")
        .agg(F.min("load_date").alias("valid_from"), F.first("state").alias("state"), F.sort_array(F.collect_list("load_date")).alias("days"))
    )
    next_one = F.lead("valid_from").over(Window.partitionBy("account_id").orderBy("valid_from"))
    return versions.select("account_id", "valid_from", next_one.alias("valid_to"), "state.*", "days")


class AccountHistory(BatchTable):
    """The history table in ``folder``, updated by a stream of accounts rows."""

    def table(self) -> DataFrame:
        """The history after the last batch that was applied in full."""
        return self._stored().select(HISTORY_COLUMNS)

    def _schema(self) -> T.StructType:
        return account_versions(self.spark.createDataFrame([], schemas.ACCOUNTS)).schema

    def _changes(self, rows: DataFrame, batch: int) -> DataFrame:
        days = new = rows.select(schemas.ACCOUNTS.names).where(F.col("account_id").isNotNull())
        if batch > 0:
            known = self._written(batch - 1).join(new.select("account_id").distinct(), "account_id", "left_semi")
            days = new.unionByName(known.withColumn("load_date", F.explode("days")).select(schemas.ACCOUNTS.names))
        return account_versions(days)

    def _latest(self, written: DataFrame) -> DataFrame:
        """Each account's latest history; outdated ones hold no day that it lacks."""
        newest = F.max("batch").over(Window.partitionBy("account_id"))
        return written.withColumn("newest", newest).where("batch = newest").drop("batch", "newest")
