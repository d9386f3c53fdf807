"""Reports over the feeds that find what the event job would repeat, drop or bloat.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.config import stored
from changefeed.operators import profiling
from changefeed.operators.components import connected_components
from changefeed.operators.skew import spread_join
from changefeed.operators.states import book_movements
from changefeed.tables import read_table

FEED_TABLES = ("accounts", "relations", "addresses", "branches", "feed_lines")


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: rows, distinct rows and exact repeats."""
    parts = [profiling.duplicate_summary(read_table(spark, folder, t), t) for t in FEED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def load_date_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and delivery day: rows and distinct ids delivered."""
    parts = [
        profiling.per_day_counts(read_table(spark, folder, "accounts"), "accounts", "account_id"),
        profiling.per_day_counts(read_table(spark, folder, "relations"), "relations", "account_id"),
        profiling.per_day_counts(read_table(spark, folder, "addresses"), "addresses", "party_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def relations_per_account_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many account ids carry n relations, for every n that occurs (0 included)."""
    return profiling.fan_out_histogram(
        read_table(spark, folder, "accounts"), read_table(spark, folder, "relations"), "account_id"
    )


def top_parties_by_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty parties linked to the most distinct accounts."""
    return profiling.top_by_distinct(read_table(spark, folder, "relations"), "party_id", "account_id", 20, "accounts")


def orphan_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Relations whose account id is null or names no accounts row; the event job drops them."""
    return profiling.rows_without_match(
        read_table(spark, folder, "relations"), read_table(spark, folder, "accounts"), "account_id"
    )


def relations_without_address(spark: SparkSession, folder: str) -> DataFrame:
    """Relations whose party has no address row; their events carry no address."""
    return profiling.rows_without_match(
        read_table(spark, folder, "relations"), read_table(spark, folder, "addresses"), "party_id"
    )


def accounts_without_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts rows that will be published without any party relations."""
    return profiling.rows_without_match(
        read_table(spark, folder, "accounts"), read_table(spark, folder, "relations"), "account_id"
    )


def multi_address_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Parties with two or more address rows, with their number of distinct addresses."""
    addresses = read_table(spark, folder, "addresses").where(F.col("party_id").isNotNull())
    fields = ["address_line_1", "address_line_2", "city", "postal_code", "country_of_address", "address_start_date"]
    return (
        addresses.groupBy("party_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("address_rows"),
            F.count_distinct(F.struct(*fields)).cast("bigint").alias("distinct_addresses"),
        )
        .where(F.col("address_rows") >= 2)
    )


def branch_country_check(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows whose branch is unknown or whose country differs from the branch's.

    A branch holding a large share of the accounts is spread over several tasks.
    """
    accounts = read_table(spark, folder, "accounts").select("load_date", "account_id", "branch_code", "country")
    branches = read_table(spark, folder, "branches").select(
        "branch_code", F.col("branch_code").alias("_branch"), F.col("country").alias("_branch_country")
    )
    joined = spread_join(accounts, branches, "branch_code", "left")
    issue = (
        F.when(F.col("_branch").isNull(), F.lit("unknown_branch"))
        .when(F.col("country").isNull() | (F.col("country") != F.col("_branch_country")), F.lit("country_mismatch"))
    )
    return (
        joined.select("load_date", "account_id", "branch_code", "country", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


FEED_QUALITY_METRICS = (
    "accounts",
    "active",
    "no_title",
    "no_tax",
    "no_relations",
    "relations",
    "no_address",
    "unknown_account",
    "inactive_only",
    "max_relations",
    "addresses",
)


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness counts of the three feeds before publishing, one row per metric.

    Accounts and relations are each reduced to one row per account id (the null id is its
    own group and matches nothing), then full-outer joined on that id; relations and
    addresses likewise per party id. Two single-row aggregates give all the metrics.
    """
    accounts = read_table(spark, folder, "accounts")
    relations = read_table(spark, folder, "relations")
    addresses = read_table(spark, folder, "addresses")

    acc_keys = accounts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("acc_rows"),
        F.count(F.when(F.col("active_ind") == 1, True)).alias("active_rows"),
        F.count(F.when(F.col("legal_title_1").isNull() & F.col("legal_title_2").isNull(), True)).alias("untitled"),
        F.count(F.when(F.col("tax_id_type").isNull() & F.col("tax_id").isNull(), True)).alias("untaxed"),
    )
    rel_keys = relations.groupBy("account_id").agg(F.count(F.lit(1)).alias("rel_rows"))
    by_account = acc_keys.join(rel_keys, acc_keys["account_id"] == rel_keys["account_id"], "full_outer").select(
        F.coalesce(acc_keys["account_id"], rel_keys["account_id"]).alias("account_id"),
        "acc_rows", "active_rows", "untitled", "untaxed", "rel_rows",
    )
    account_metrics = by_account.agg(
        F.coalesce(F.sum("acc_rows"), F.lit(0)).alias("accounts"),
        F.coalesce(F.sum("active_rows"), F.lit(0)).alias("active"),
        F.coalesce(F.sum("untitled"), F.lit(0)).alias("no_title"),
        F.coalesce(F.sum("untaxed"), F.lit(0)).alias("no_tax"),
        F.coalesce(F.sum(F.when(F.col("rel_rows").isNull(), F.col("acc_rows"))), F.lit(0)).alias("no_relations"),
        F.coalesce(F.sum(F.when(F.col("acc_rows").isNull(), F.col("rel_rows"))), F.lit(0)).alias("unknown_account"),
        F.coalesce(
            F.sum(F.when(F.col("acc_rows").isNotNull() & (F.col("active_rows") == 0), F.col("rel_rows"))), F.lit(0)
        ).alias("inactive_only"),
        F.coalesce(F.max(F.when(F.col("account_id").isNotNull(), F.col("rel_rows"))), F.lit(0)).alias("max_relations"),
    )

    rel_parties = relations.groupBy("party_id").agg(F.count(F.lit(1)).alias("rel_rows"))
    addr_parties = addresses.groupBy("party_id").agg(F.count(F.lit(1)).alias("addr_rows"))
    by_party = rel_parties.join(addr_parties, rel_parties["party_id"] == addr_parties["party_id"], "full_outer")
    party_metrics = by_party.agg(
        F.coalesce(F.sum("rel_rows"), F.lit(0)).alias("relations"),
        F.coalesce(F.sum(F.when(F.col("addr_rows").isNull(), F.col("rel_rows"))), F.lit(0)).alias("no_address"),
        F.coalesce(F.sum("addr_rows"), F.lit(0)).alias("addresses"),
    )
    account_part = profiling.stack_metrics(
        account_metrics,
        ["accounts", "active", "no_title", "no_tax", "no_relations", "unknown_account", "inactive_only", "max_relations"],
    )
    party_part = profiling.stack_metrics(party_metrics, ["relations", "no_address", "addresses"])
    return account_part.unionByName(party_part)


# Account columns compared between deliveries of one account, in table order.
REDELIVERY_COLUMNS = (
    "active_ind", "source_sys", "account_start_date", "legal_title_1", "legal_title_2",
    "tax_id_type", "tax_id", "branch_code", "country",
)


def redelivered_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account ids delivered on more than one day, with the columns whose values differ.

    ``changed`` names, in table order, the columns that do not hold one value on all of
    the account's rows (a null counts as a value). Min, max and null counts decide it,
    all of which combine map-side, so an account delivered very often costs no more.
    """
    accounts = read_table(spark, folder, "accounts").where(F.col("account_id").isNotNull())
    stats = []
    for c in REDELIVERY_COLUMNS:
        stats += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    grouped = accounts.groupBy("account_id").agg(
        F.count_distinct("load_date").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("load_date").alias("first_load_date"),
        F.max("load_date").alias("last_load_date"),
        *stats,
    )
    flags = [
        F.when(
            (F.col(f"_min_{c}") != F.col(f"_max_{c}"))
            | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("rows"))),
            F.lit(c),
        )
        for c in REDELIVERY_COLUMNS
    ]
    return grouped.where(F.col("deliveries") >= 2).select(
        "account_id", "deliveries", "rows", "first_load_date", "last_load_date",
        F.array_compact(F.array(*flags)).alias("changed"),
    )


# Role codes the event carries for a relation: primary holder and secondary holder.
RELATION_ROLES = ("F-N", "F-S")


def relation_role_check(spark: SparkSession, folder: str) -> DataFrame:
    """Relation rows whose role is not exactly a known code: ``missing`` (null) or ``unknown_role``."""
    relations = read_table(spark, folder, "relations")
    issue = F.when(F.col("relation_type").isNull(), F.lit("missing")).when(
        ~F.col("relation_type").isin(*RELATION_ROLES), F.lit("unknown_role")
    )
    return relations.select(*relations.columns, issue.alias("issue")).where(F.col("issue").isNotNull())


def current_party_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per party with an address: the address with the latest start date.

    Ties on the start date go to the later delivery day, then to the larger address
    (column by column), so the pick is the same on every run. Rows without a start date
    lose to any dated row. ``address_rows`` counts all of the party's address rows.
    ``max_by`` combines map-side, so a party with very many rows costs no more.
    """
    addresses = read_table(spark, folder, "addresses").where(F.col("party_id").isNotNull())
    fields = ["address_line_1", "address_line_2", "city", "postal_code", "country_of_address", "address_start_date"]
    order = F.struct(
        F.col("address_start_date").isNotNull().alias("dated"),
        F.col("address_start_date"),
        F.col("load_date"),
        *[F.col(c) for c in fields],
    )
    picked = addresses.groupBy("party_id").agg(
        F.max_by(F.struct(*fields, "load_date"), order).alias("_current"),
        F.count(F.lit(1)).cast("bigint").alias("address_rows"),
    )
    return picked.select("party_id", *[F.col(f"_current.{c}").alias(c) for c in fields],
                         F.col("_current.load_date").alias("load_date"), "address_rows")


# Reference SQL (DuckDB, tables as views under their names) stating what each report returns.

DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated"
    for t in FEED_TABLES
)

LOAD_DATE_COUNTS_SQL = """
SELECT 'accounts' AS name, load_date, count(*) AS row_count, count(DISTINCT account_id) AS ids
FROM accounts GROUP BY load_date
UNION ALL
SELECT 'relations', load_date, count(*), count(DISTINCT account_id) FROM relations GROUP BY load_date
UNION ALL
SELECT 'addresses', load_date, count(*), count(DISTINCT party_id) FROM addresses GROUP BY load_date
"""

RELATIONS_PER_ACCOUNT_HISTOGRAM_SQL = """
WITH k AS (SELECT DISTINCT account_id FROM accounts WHERE account_id IS NOT NULL),
     n AS (SELECT account_id, count(*) AS n FROM relations WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT CAST(coalesce(n.n, 0) AS BIGINT) AS relations, count(*) AS accounts
FROM k LEFT JOIN n ON k.account_id = n.account_id
GROUP BY 1
"""

TOP_PARTIES_BY_ACCOUNTS_SQL = """
WITH c AS (
  SELECT party_id, count(DISTINCT account_id) AS accounts
  FROM relations WHERE party_id IS NOT NULL GROUP BY party_id
)
SELECT CAST(row_number() OVER (ORDER BY accounts DESC, party_id) AS INTEGER) AS rank, party_id, accounts
FROM c ORDER BY accounts DESC, party_id LIMIT 20
"""

ORPHAN_RELATIONS_SQL = """
SELECT * FROM relations r
WHERE r.account_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = r.account_id)
"""

RELATIONS_WITHOUT_ADDRESS_SQL = """
SELECT * FROM relations r
WHERE r.party_id IS NULL OR NOT EXISTS (SELECT 1 FROM addresses a WHERE a.party_id = r.party_id)
"""

ACCOUNTS_WITHOUT_RELATIONS_SQL = """
SELECT * FROM accounts a
WHERE a.account_id IS NULL OR NOT EXISTS (SELECT 1 FROM relations r WHERE r.account_id = a.account_id)
"""

MULTI_ADDRESS_PARTIES_SQL = """
SELECT party_id, count(*) AS address_rows,
       count(DISTINCT {'l1': address_line_1, 'l2': address_line_2, 'c': city, 'p': postal_code,
                       'k': country_of_address, 'd': address_start_date}) AS distinct_addresses
FROM addresses WHERE party_id IS NOT NULL
GROUP BY party_id HAVING count(*) >= 2
"""

BRANCH_COUNTRY_CHECK_SQL = """
SELECT * FROM (
  SELECT a.load_date, a.account_id, a.branch_code, a.country,
         CASE WHEN b.branch_code IS NULL THEN 'unknown_branch'
              WHEN a.country IS NULL OR a.country <> b.country THEN 'country_mismatch' END AS issue
  FROM accounts a LEFT JOIN branches b ON a.branch_code = b.branch_code
) WHERE issue IS NOT NULL
"""

FEED_QUALITY_REPORT_SQL = """
WITH r AS (SELECT account_id, count(*) AS n FROM relations WHERE account_id IS NOT NULL GROUP BY account_id),
     acc AS (SELECT account_id, max(CASE WHEN active_ind = 1 THEN 1 ELSE 0 END) AS any_active
             FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT 'accounts' AS metric, (SELECT count(*) FROM accounts) AS value
UNION ALL SELECT 'active', (SELECT count(*) FROM accounts WHERE active_ind = 1)
UNION ALL SELECT 'no_title', (SELECT count(*) FROM accounts WHERE legal_title_1 IS NULL AND legal_title_2 IS NULL)
UNION ALL SELECT 'no_tax', (SELECT count(*) FROM accounts WHERE tax_id_type IS NULL AND tax_id IS NULL)
UNION ALL SELECT 'no_relations', (SELECT count(*) FROM accounts a
    WHERE a.account_id IS NULL OR a.account_id NOT IN (SELECT account_id FROM r))
UNION ALL SELECT 'relations', (SELECT count(*) FROM relations)
UNION ALL SELECT 'no_address', (SELECT count(*) FROM relations x
    WHERE x.party_id IS NULL OR NOT EXISTS (SELECT 1 FROM addresses d WHERE d.party_id = x.party_id))
UNION ALL SELECT 'unknown_account', (SELECT count(*) FROM relations x
    WHERE x.account_id IS NULL OR x.account_id NOT IN (SELECT account_id FROM acc))
UNION ALL SELECT 'inactive_only', (SELECT count(*) FROM relations x JOIN acc ON x.account_id = acc.account_id
    WHERE acc.any_active = 0)
UNION ALL SELECT 'max_relations', (SELECT coalesce(max(n), 0) FROM r)
UNION ALL SELECT 'addresses', (SELECT count(*) FROM addresses)
"""

REDELIVERED_ACCOUNTS_SQL = """
SELECT account_id, count(DISTINCT load_date) AS deliveries, count(*) AS rows,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date,
       list_filter([CASE WHEN count(DISTINCT active_ind) + (count(*) > count(active_ind))::INT > 1 THEN 'active_ind' END, CASE WHEN count(DISTINCT source_sys) + (count(*) > count(source_sys))::INT > 1 THEN 'source_sys' END, CASE WHEN count(DISTINCT account_start_date) + (count(*) > count(account_start_date))::INT > 1 THEN 'account_start_date' END, CASE WHEN count(DISTINCT legal_title_1) + (count(*) > count(legal_title_1))::INT > 1 THEN 'legal_title_1' END, CASE WHEN count(DISTINCT legal_title_2) + (count(*) > count(legal_title_2))::INT > 1 THEN 'legal_title_2' END, CASE WHEN count(DISTINCT tax_id_type) + (count(*) > count(tax_id_type))::INT > 1 THEN 'tax_id_type' END, CASE WHEN count(DISTINCT tax_id) + (count(*) > count(tax_id))::INT > 1 THEN 'tax_id' END, CASE WHEN count(DISTINCT branch_code) + (count(*) > count(branch_code))::INT > 1 THEN 'branch_code' END, CASE WHEN count(DISTINCT country) + (count(*) > count(country))::INT > 1 THEN 'country' END], lambda x: x IS NOT NULL) AS changed
FROM accounts WHERE account_id IS NOT NULL
GROUP BY account_id HAVING count(DISTINCT load_date) >= 2
"""

RELATION_ROLE_CHECK_SQL = """
SELECT *, CASE WHEN relation_type IS NULL THEN 'missing' ELSE 'unknown_role' END AS issue
FROM relations WHERE relation_type IS NULL OR relation_type NOT IN ('F-N', 'F-S')
"""

CURRENT_PARTY_ADDRESSES_SQL = """
SELECT party_id, address_line_1, address_line_2, city, postal_code, country_of_address, address_start_date,
       load_date, address_rows
FROM (
  SELECT *, count(*) OVER (PARTITION BY party_id) AS address_rows,
         row_number() OVER (PARTITION BY party_id ORDER BY address_start_date IS NOT NULL DESC,
                            address_start_date DESC, load_date DESC, address_line_1 DESC NULLS LAST,
                            address_line_2 DESC NULLS LAST, city DESC NULLS LAST, postal_code DESC NULLS LAST,
                            country_of_address DESC NULLS LAST) AS pick
  FROM addresses WHERE party_id IS NOT NULL
) WHERE pick = 1
"""


def connected_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that shared parties connect, directly or over other accounts, with the size of their group.

    A group is named by its smallest account id. Each account is linked to the smallest one
    of each of its parties, so a party on very many accounts adds no pairs of accounts, and
    accounts that share no party are not in the graph at all.
    """
    relations = read_table(spark, folder, "relations")
    held = relations.where("account_id IS NOT NULL AND party_id IS NOT NULL").select("account_id", "party_id")
    links = spread_join(held, held.groupBy("party_id").agg(F.min("account_id").alias("first")), "party_id", "inner")
    groups = connected_components(links, "account_id", "first", hot_nodes=True).toDF("account_id", "group_id")
    ids = read_table(spark, folder, "accounts").select("account_id").unionByName(relations.select("account_id"))
    placed = (
        ids.where("account_id IS NOT NULL").distinct().join(groups, "account_id", "left")
        .select("account_id", F.coalesce("group_id", "account_id").alias("group_id"))
    )
    # One group may hold most accounts.
    placed = stored(placed, "account-groups")
    sizes = placed.groupBy("group_id").agg(F.count("*").alias("accounts"))
    return spread_join(placed, sizes, "group_id", "inner").select("account_id", "group_id", "accounts")


def branch_book_movements(spark: SparkSession, folder: str) -> DataFrame:
    """How each branch's book of open accounts changed from delivery day to delivery day."""
    return book_movements(read_table(spark, folder, "accounts"))


BRANCH_BOOK_MOVEMENTS_SQL = """
WITH states AS (
  SELECT account_id, load_date, CASE WHEN active_ind = 1 THEN coalesce('b' || branch_code, '') END AS book,
         lead(load_date) OVER (PARTITION BY account_id ORDER BY load_date) AS until
  FROM (SELECT *, row_number() OVER (
          PARTITION BY account_id, load_date
          ORDER BY active_ind DESC NULLS LAST, source_sys DESC NULLS LAST, account_start_date DESC NULLS LAST,
                   legal_title_1 DESC NULLS LAST, legal_title_2 DESC NULLS LAST, tax_id_type DESC NULLS LAST,
                   tax_id DESC NULLS LAST, branch_code DESC NULLS LAST) AS pick
        FROM accounts WHERE account_id IS NOT NULL)
  WHERE pick = 1),
days AS (SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous FROM (SELECT DISTINCT load_date FROM states)),
held AS (
  SELECT d.load_date, s.account_id, s.book
  FROM days d JOIN states s ON d.load_date >= s.load_date AND (s.until IS NULL OR d.load_date < s.until)
  WHERE s.book IS NOT NULL),
before AS (SELECT d.load_date, h.account_id, h.book FROM held h JOIN days d ON h.load_date = d.previous),
pairs AS (
  SELECT load_date, h.book AS book, b.book AS old FROM held h FULL JOIN before b USING (load_date, account_id)),
sides AS (
  SELECT load_date, book, 0 AS opening, (old IS NULL)::INT AS opened, (old <> book)::INT AS moved_in, 0 AS closed, 0 AS moved_out, 1 AS closing
  FROM pairs WHERE book IS NOT NULL
  UNION ALL
  SELECT load_date, old, 1, 0, 0, (book IS NULL)::INT, (old <> book)::INT, 0 FROM pairs WHERE old IS NOT NULL)
SELECT load_date, CASE WHEN book <> '' THEN substr(book, 2) END AS branch_code,
       sum(opening)::BIGINT AS opening, sum(opened)::BIGINT AS opened, coalesce(sum(moved_in), 0)::BIGINT AS moved_in,
       sum(closed)::BIGINT AS closed, coalesce(sum(moved_out), 0)::BIGINT AS moved_out, sum(closing)::BIGINT AS closing
FROM sides GROUP BY load_date, book
"""


def feed_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How the values of every feed column differ, day by day, from those delivered before.

    A delivery with shifted columns, a new code list or a broken export shows here before
    its events are published.
    """
    return reduce(DataFrame.unionByName, [profiling.value_drift(read_table(spark, folder, t), t) for t in ("accounts", "relations", "addresses")])


FEED_VALUE_DRIFT_SQL = """
WITH cells AS (
  SELECT 'accounts' AS feed, load_date, column_name, value FROM (FROM
    (SELECT load_date, CAST(COLUMNS(* EXCLUDE (load_date)) AS VARCHAR) FROM accounts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_date)))))
  UNION ALL
  SELECT 'relations', load_date, column_name, value FROM (FROM
    (SELECT load_date, CAST(COLUMNS(* EXCLUDE (load_date)) AS VARCHAR) FROM relations)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_date)))))
  UNION ALL
  SELECT 'addresses', load_date, column_name, value FROM (FROM
    (SELECT load_date, CAST(COLUMNS(* EXCLUDE (load_date)) AS VARCHAR) FROM addresses)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_date)))))),
counts AS (SELECT feed, column_name, load_date, value, count(*) AS n FROM cells WHERE load_date IS NOT NULL GROUP BY ALL),
totals AS (SELECT feed, column_name, load_date, sum(n) AS n FROM counts GROUP BY ALL),
pairs AS (
  SELECT t.feed, t.column_name, t.load_date, t.n, sum(e.n) AS earlier
  FROM totals t JOIN totals e ON e.feed = t.feed AND e.column_name = t.column_name AND e.load_date < t.load_date
  GROUP BY ALL),
known AS (
  SELECT c.feed, c.column_name, c.load_date, c.value, c.n, coalesce(sum(e.n), 0) AS earlier
  FROM counts c LEFT JOIN counts e
    ON e.feed = c.feed AND e.column_name = c.column_name AND e.value IS NOT DISTINCT FROM c.value AND e.load_date < c.load_date
  GROUP BY ALL)
SELECT p.feed, p.column_name, p.load_date,
       sum(least(k.n * p.earlier, k.earlier * p.n))::DOUBLE / any_value(p.n * p.earlier)::DOUBLE AS overlap,
       sum(CASE WHEN k.earlier = 0 THEN k.n ELSE 0 END)::BIGINT AS new_rows
FROM pairs p JOIN known k USING (feed, column_name, load_date)
GROUP BY p.feed, p.column_name, p.load_date
"""
