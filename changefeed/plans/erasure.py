"""Erasing long-closed accounts, and the parties that hold no other account, from the feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.config import scratch_folder, stored
from changefeed.operators.profiling import rows_without_match
from changefeed.operators.skew import spread_join
from changefeed.operators.states import largest_rows
from changefeed.tables import read_feeds, table_path

CUTOFF = date(2026, 12, 15)


def closed_accounts(accounts: DataFrame, cutoff: date) -> DataFrame:
    """Ids of the accounts whose latest row says that they are closed and came on or before ``cutoff``."""
    latest = largest_rows(accounts.where("account_id IS NOT NULL").select("load_date", "active_ind", "account_id"), ["account_id"])
    return latest.where((F.col("active_ind") == 0) & (F.col("load_date") <= F.lit(cutoff))).select("account_id")


def parties_without_other_accounts(relations: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ids of the parties whose relations all name one of ``accounts`` (account_id).

    A relation without an account id, or with one that isn't in ``accounts``, keeps its party out.
    """
    elsewhere = rows_without_match(relations.select("account_id", "party_id"), accounts, "account_id")
    return rows_without_match(relations.select("party_id").where("party_id IS NOT NULL").distinct(), elsewhere, "party_id")


def _removed(kind: str, due: DataFrame, key: str, feeds: list[DataFrame]) -> DataFrame:
    """How many rows of ``feeds`` hold each id of ``due``, 0 included."""
    counts = due.select(key, F.lit(0).alias("rows"))
    for feed in feeds:
        counts = counts.unionAll(spread_join(feed.select(key), due, key, "left_semi").select(key, F.lit(1).alias("rows")))
    return counts.groupBy(F.lit(kind).alias("kind"), F.col(key).alias("id")).agg(F.sum("rows").alias("rows_removed"))


def erase_closed_accounts(accounts: DataFrame, relations: DataFrame, addresses: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Write the three feeds without long-closed accounts to the new ``folder``, and return what was removed.

    Left out are all accounts and relations rows of accounts closed by ``cutoff``, and all
    addresses rows of parties that hold no other account. The result (kind, id,
    rows_removed), with a row for each such account and party, is written last, as table
    ``removed``: a folder that has it is complete. The feeds that are read stay as they are
    until the caller puts the new ones in their place, so a run that was stopped is
    completed by running it again, into another folder.
    """
    closed = stored(closed_accounts(accounts, cutoff), "closed-accounts")
    parties = stored(parties_without_other_accounts(relations, closed), "parties-without-accounts")
    for name, feed, due, key in (
        ("accounts", accounts, closed, "account_id"), ("relations", relations, closed, "account_id"), ("addresses", addresses, parties, "party_id"),
    ):
        rows_without_match(feed, due, key).select(feed.columns).write.parquet(table_path(folder, name))
    removed = _removed("account", closed, "account_id", [accounts, relations]).unionAll(_removed("party", parties, "party_id", [addresses]))
    removed.write.parquet(table_path(folder, "removed"))
    return accounts.sparkSession.read.schema(removed.schema).parquet(table_path(folder, "removed"))


def closed_account_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """What the erasure up to ``CUTOFF`` removes; the remaining feeds go to the checkpoint folder."""
    return erase_closed_accounts(*read_feeds(spark, folder), CUTOFF, scratch_folder(spark, "remaining-feeds"))


CLOSED_ACCOUNT_ERASURE_SQL = """
WITH latest AS (
  SELECT account_id, load_date, active_ind,
         row_number() OVER (PARTITION BY account_id ORDER BY load_date DESC NULLS LAST, active_ind DESC NULLS LAST) AS pick
  FROM accounts WHERE account_id IS NOT NULL),
closed AS (SELECT account_id FROM latest WHERE pick = 1 AND active_ind = 0 AND load_date <= DATE '2026-12-15'),
parties AS (
  SELECT r.party_id FROM relations r LEFT JOIN closed c ON r.account_id = c.account_id
  WHERE r.party_id IS NOT NULL GROUP BY r.party_id HAVING count(*) = count(c.account_id)),
held AS (SELECT account_id FROM accounts UNION ALL SELECT account_id FROM relations)
SELECT 'account' AS kind, c.account_id AS id, count(h.account_id) AS rows_removed
FROM closed c LEFT JOIN held h ON h.account_id = c.account_id GROUP BY c.account_id
UNION ALL
SELECT 'party', p.party_id, count(a.party_id)
FROM parties p LEFT JOIN addresses a ON a.party_id = p.party_id GROUP BY p.party_id
"""
