from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from datasets import data_dir, odd_dir
from pyspark.sql import functions as F

from changefeed import schemas
from changefeed.operators.components import _nearest, connected_components
from changefeed.plans import reports
from changefeed.plans.reports import connected_accounts
from changefeed.tables import read_table


def expected_groups(accounts, relations):
    """(smallest reachable account, accounts in the group) of each account, by walking the links."""
    parties, holders = defaultdict(set), defaultdict(set)
    for account, party in relations:
        if account is not None and party is not None:
            parties[account].add(party)
            holders[party].add(account)
    group, walked = {}, set()
    for first in sorted({a for a in [*accounts, *(a for a, _ in relations)] if a is not None}):
        waiting = [] if first in group else [first]
        group.setdefault(first, first)
        while waiting:
            for party in parties[waiting.pop()] - walked:
                walked.add(party)
                new = [a for a in holders[party] if a not in group]
                group.update(dict.fromkeys(new, first))
                waiting += new
    sizes = Counter(group.values())
    return {a: (g, sizes[g]) for a, g in group.items()}


@pytest.mark.parametrize("folder", [data_dir("sf0.001"), odd_dir()])
def test_groups_equal_those_of_walking_the_links(spark, folder):
    accounts = [r[0] for r in read_table(spark, folder, "accounts").select("account_id").collect()]
    relations = [tuple(r) for r in read_table(spark, folder, "relations").select("account_id", "party_id").collect()]
    found = connected_accounts(spark, folder).collect()
    assert len(found) == len({r.account_id for r in found})
    assert {r.account_id: (r.group_id, r.accounts) for r in found} == expected_groups(accounts, relations)


def test_links_of_a_hot_node_are_spread_over_tasks(spark):
    # Half of all links lead to one node; the others form chains of two.
    hot = spark.range(1, 150_001).selectExpr("id AS a", "0L AS b")
    links = hot.unionByName(spark.range(200_000, 350_000).selectExpr("2 * id AS a", "2 * id + 1 AS b"))
    with_settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in with_settings}
    try:
        for name, value in with_settings.items():
            spark.conf.set(name, value)
        near = _nearest(links.selectExpr("b AS u", "a AS v"), hot_nodes=True)
        rows = sorted(r["count"] for r in near.groupBy(F.spark_partition_id()).count().collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(rows) == 300_000 and rows[-1] < 3 * rows[len(rows) // 2]
    found = connected_components(links, "a", "b", hot_nodes=True)
    assert found.where("component = 0").count() == 150_001
    assert found.where("component > 0").selectExpr("count(*)", "count(DISTINCT component)").first()[:] == (300_000, 150_000)


def test_only_accounts_that_share_a_party_are_in_the_graph(spark, scratch, monkeypatch):
    held = [("a", "p"), ("b", "p"), ("c", "p"), ("d", "q"), ("d", "q"), ("e", None), (None, "p")]
    columns = [c for c in schemas.RELATIONS.fieldNames() if c not in ("account_id", "party_id")]
    rows = spark.createDataFrame(held, "account_id string, party_id string").select("*", *[F.lit(None).cast(schemas.RELATIONS[c].dataType).alias(c) for c in columns])
    rows.write.parquet(f"{scratch}/relations.parquet")
    spark.createDataFrame([], schemas.ACCOUNTS).write.parquet(f"{scratch}/accounts.parquet")
    graphs = []

    def noted(links, left, right, **options):
        graphs.append({tuple(r) for r in links.select(left, right).where(F.col(left) != F.col(right)).collect()})
        return connected_components(links, left, right, **options)

    monkeypatch.setattr(reports, "connected_components", noted)
    found = {tuple(r) for r in connected_accounts(spark, scratch).collect()}
    assert found == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1)}
    assert graphs == [{("b", "a"), ("c", "a")}]
