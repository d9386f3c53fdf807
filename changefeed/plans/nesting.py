"""Jobs that show each nesting step on the feed tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.functions.json import compact_json
from changefeed.operators import accounts as acc
from changefeed.operators import nesting
from changefeed.operators.accounts import ADDRESS_FIELDS
from changefeed.tables import read_table

ADDRESS_COLUMNS = list(ADDRESS_FIELDS.values())


def relations_with_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Every relation with its party's address columns; k addresses give k rows, none gives nulls."""
    relations = read_table(spark, folder, "relations").select(
        "account_id", "party_id", "relation_type", "relation_start_date"
    )
    addresses = read_table(spark, folder, "addresses").select("party_id", *ADDRESS_COLUMNS)
    joined = nesting.lookup_left_join(relations, addresses, "party_id")
    return joined.select("account_id", "party_id", "relation_type", "relation_start_date", *ADDRESS_COLUMNS)


def relations_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Each account id of relations (null included) with the JSON array of its relations."""
    grouped = acc.party_relations(read_table(spark, folder, "relations"), read_table(spark, folder, "addresses"))
    return grouped.select(
        "account_id",
        compact_json("partyRelations").alias("relations"),
        F.size("partyRelations").cast("bigint").alias("elements"),
    )


def accounts_with_party_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every accounts row with the sorted party ids of its relations, null when it has none."""
    accounts = read_table(spark, folder, "accounts").select("account_id", "source_sys")
    relations = read_table(spark, folder, "relations")
    nested = nesting.nest_children(accounts, relations, "account_id", ["party_id"], "parties")
    return nested.select("account_id", "source_sys", F.col("parties.party_id").alias("party_ids"))


def account_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every accounts row with the JSON array of its relations and addresses, null when none."""
    docs = acc.contract_documents(
        read_table(spark, folder, "accounts"),
        read_table(spark, folder, "relations"),
        read_table(spark, folder, "addresses"),
    )
    return docs.select(
        "account_id",
        compact_json("partyRelations").alias("partyRelations"),
        F.when(F.col("partyRelations").isNotNull(), F.size("partyRelations")).cast("bigint").alias("elements"),
    )


def party_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per party: its relation rows, the sorted distinct accounts it holds, its primary rows.

    The rows are first reduced to distinct (party, account) pairs, a shuffle on both
    columns that spreads a custodian party over many tasks; only the already distinct
    pairs of a party meet in one task to form its (complete, never cut) array.
    """
    relations = read_table(spark, folder, "relations").where(F.col("party_id").isNotNull())
    pairs = relations.groupBy("party_id", "account_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("relation_type") == "F-N", True)).alias("primary"),
    )
    return pairs.groupBy("party_id").agg(
        F.sum("rows").cast("bigint").alias("relation_rows"),
        F.sort_array(F.collect_list("account_id")).alias("accounts"),
        F.sum("primary").cast("bigint").alias("primary_rows"),
    )


def relation_address_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every relation with the one address of its party in force on its delivery day.

    In force: the latest address start on or before the relation's load date; ties go to
    the later address delivery, then to the larger address. No such address leaves the
    address columns null. Unlike the event, which repeats a relation per address row,
    each relation row appears once.
    """
    relations = read_table(spark, folder, "relations")
    addresses = read_table(spark, folder, "addresses").withColumnRenamed("load_date", "address_load_date")
    fields = [c for c in ADDRESS_COLUMNS if c != "address_start_date"]
    joined = nesting.as_of_lookup(
        relations, addresses, "party_id", at="load_date", since="address_start_date", fields=fields,
        tie_breakers=["address_load_date"],
    )
    return joined.select(*relations.columns, *ADDRESS_COLUMNS)


# Reference SQL (DuckDB, tables as views under their names) for the plain-column jobs.

LOOKUP_LEFT_JOIN_SQL = """
SELECT r.account_id, r.party_id, r.relation_type, r.relation_start_date,
       a.address_line_1, a.address_line_2, a.city, a.postal_code, a.country_of_address, a.address_start_date
FROM relations r LEFT JOIN addresses a ON r.party_id = a.party_id
"""

ATTACH_CHILDREN_SQL = """
SELECT a.account_id, a.source_sys, c.party_ids
FROM accounts a LEFT JOIN (
  SELECT account_id, list(party_id ORDER BY party_id NULLS FIRST) AS party_ids
  FROM relations WHERE account_id IS NOT NULL GROUP BY account_id
) c ON a.account_id = c.account_id
"""

PARTY_DOCUMENTS_SQL = """
SELECT party_id, count(*) AS relation_rows,
       coalesce(list_sort(list_distinct(list(account_id))), []) AS accounts,
       count(*) FILTER (WHERE relation_type = 'F-N') AS primary_rows
FROM relations WHERE party_id IS NOT NULL GROUP BY party_id
"""

RELATION_ADDRESS_AS_OF_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS rid FROM relations),
c AS (
  SELECT r.rid, a.address_line_1, a.address_line_2, a.city, a.postal_code, a.country_of_address,
         a.address_start_date,
         row_number() OVER (PARTITION BY r.rid ORDER BY a.address_start_date DESC, a.load_date DESC,
                            a.address_line_1 DESC NULLS LAST, a.address_line_2 DESC NULLS LAST,
                            a.city DESC NULLS LAST, a.postal_code DESC NULLS LAST,
                            a.country_of_address DESC NULLS LAST) AS pick
  FROM r JOIN addresses a ON r.party_id = a.party_id AND a.address_start_date <= r.load_date
)
SELECT r.load_date, r.account_id, r.party_id, r.relation_type, r.relation_start_date,
       c.address_line_1, c.address_line_2, c.city, c.postal_code, c.country_of_address, c.address_start_date
FROM r LEFT JOIN c ON r.rid = c.rid AND c.pick = 1
"""
