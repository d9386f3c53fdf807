"""Physical plans: filters and column pruning reach the Parquet scans, and no Python runs per row."""

from __future__ import annotations

import re

from changefeed.plans import feeds, nesting, reports
from datasets import data_dir

FOLDER = data_dir("sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_reports_read_only_the_columns_they_need(spark):
    plan = _plan(reports.orphan_relations(spark, FOLDER))
    account_scans = [s for s in _scans(plan) if "accounts.parquet" in s]
    assert account_scans and all(re.search(r"ReadSchema: struct<account_id:string>", s) for s in account_scans)
    plan = _plan(nesting.party_documents(spark, FOLDER))
    [scan] = _scans(plan)
    assert "load_date" not in scan.split("ReadSchema")[1]


def test_landed_feed_filter_reaches_the_scan(spark):
    from changefeed.operators import feed_lines as fl
    from changefeed.tables import read_table

    lines = read_table(spark, FOLDER, "feed_lines").where("file_name LIKE 'landing/accounts/%'")
    plan = _plan(fl.parse_valid_lines(fl.validate_lines(lines), "accounts", feeds.schemas.ACCOUNTS_DDL))
    assert all("StringStartsWith(file_name,la" in s.split("PushedFilters")[1] for s in _scans(plan))


def test_landed_lines_are_split_once_and_read_by_feed(spark, scratch):
    from changefeed.operators import feed_lines as fl
    from changefeed.tables import read_table

    lines = read_table(spark, FOLDER, "feed_lines")
    checked = fl.validate_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert checked.count("regexp_extract_all(") == 1
    validated = feeds.land_feed_lines(spark, lines, f"{scratch}/tables", f"{scratch}/bad", f"{scratch}/checked")
    [scan] = _scans(_plan(fl.parse_valid_lines(validated, "relations", feeds.schemas.RELATIONS_DDL)))
    partition_filters = scan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert "= relations" in partition_filters and "valid" in partition_filters
