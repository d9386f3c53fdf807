"""Screening the holders of open accounts against those of closed ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.config import stored
from changefeed.operators.states import largest_rows
from changefeed.tables import read_table


def _plain_name(column: str) -> Column:
    return F.trim(F.regexp_replace(F.lower(column), " +", " "))


def _with_one_left_out(name: Column) -> Column:
    """Hashes of the name and of what is left of it without each one of its characters.

    Names that differ by one added, missing or replaced character have one of these in common.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))
    return F.array_distinct(F.transform(F.concat(F.array(name), shorter), lambda form: F.xxhash64(form)))


def returning_holders(accounts: DataFrame) -> DataFrame:
    """Rows (name, distance, open_accounts, closed_accounts): names on open accounts that closed ones had too.

    An account's latest row tells its names and whether it is open. Names are compared in
    lower case and with single spaces, and match if they differ by one character at most.
    ``distance`` is that of the nearest match, ``open_accounts`` counts the open accounts
    with exactly this name, and ``closed_accounts`` those with a matching one.

    Accounts are counted per name before names are compared, so a very common name is one
    row. Only names that share a shortened form meet, and few distinct names can share one.
    A name has about as many forms as characters, so forms travel as hashes and names as
    numbers; whoever meets is then compared by name.
    """
    latest = largest_rows(accounts.where("account_id IS NOT NULL"), ["account_id"]).where("active_ind IN (0, 1)")
    names = F.array_distinct(F.filter(F.array(_plain_name("legal_title_1"), _plain_name("legal_title_2")), lambda name: name != ""))
    holders = stored(latest.groupBy("active_ind", names.alias("names")).agg(F.count("*").alias("accounts")), "holders")

    # Sums are null for names without open, or closed, accounts.
    sums = [F.sum(F.when(F.col("active_ind") == active, F.col("accounts"))).alias(name) for active, name in ((1, "open_accounts"), (0, "closed_accounts"))]
    named = holders.select("active_ind", "accounts", F.explode("names").alias("name")).groupBy("name").agg(*sums)
    named = stored(named.withColumn("id", F.monotonically_increasing_id()), "names")
    opened = named.where("open_accounts IS NOT NULL").select("id", "name", "open_accounts")
    closed = named.where("closed_accounts IS NOT NULL").select(F.col("id").alias("match_id"), F.col("name").alias("match"), "closed_accounts")
    form = F.explode(_with_one_left_out(F.col("name"))).alias("form")
    other_form = F.explode(_with_one_left_out(F.col("match"))).alias("form")
    # Spark would estimate the size of the forms by that of the names, and might broadcast them.
    met = opened.select("id", form).join(closed.select("match_id", other_form).hint("merge"), "form").where("id <> match_id").select("id", "match_id").distinct()
    near = met.join(opened, "id").join(closed, "match_id").withColumn("distance", F.levenshtein("name", "match")).where("distance = 1")
    same = named.where("open_accounts IS NOT NULL AND closed_accounts IS NOT NULL").withColumns({"match": F.col("name"), "distance": F.lit(0)})
    columns = ["name", "open_accounts", "match", "closed_accounts", "distance"]
    matches = stored(near.select(columns).unionByName(same.select(columns)), "matching-names")

    # A closed account whose two names both match would count twice. Such names are no more
    # than two characters apart, so a common name has few partners here.
    pairs = holders.where("active_ind = 0 AND size(names) = 2").select(F.col("names")[0].alias("match"), F.col("names")[1].alias("other"), "accounts")
    twice = (
        pairs.where(F.levenshtein("match", "other") <= 2).join(matches, "match").where(F.levenshtein("name", "other") <= 1)
        .groupBy("name").agg(F.sum("accounts").alias("twice"))
    )
    found = matches.groupBy("name").agg(F.min("distance").alias("distance"), F.first("open_accounts").alias("open_accounts"), F.sum("closed_accounts").alias("closed"))
    return found.join(twice, "name", "left").select(
        "name", "distance", "open_accounts", (F.col("closed") - F.coalesce("twice", F.lit(0))).alias("closed_accounts")
    )


def returning_holder_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Holders of open accounts whom the bank seems to have had before."""
    return returning_holders(read_table(spark, folder, "accounts"))
