"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.config import stored
from changefeed.operators.skew import spread_join


def _nearest(links: DataFrame, hot_nodes: bool) -> DataFrame:
    """``links`` (u, v) with ``least``, the smallest of u and all its v.

    The minimum is combined before the shuffle and joined back. With ``hot_nodes``, the links
    of a node with very many of them are spread over several tasks.
    """
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    joined = spread_join(links, least, "u", "inner") if hot_nodes else links.join(least, "u")
    return joined.select("u", "v", F.least("least", "u").alias("least"))


def _link_larger(links: DataFrame, hot_nodes: bool) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _nearest(both, hot_nodes).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _link_smaller(links: DataFrame, hot_nodes: bool) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    near = _nearest(links, hot_nodes)
    return (
        near.select(F.col("v").alias("u"), F.col("least").alias("v"))
        .unionByName(near.select("u", F.col("least").alias("v")))
        .where("u > v")
        .distinct()
    )


def connected_components(
    links: DataFrame, left: str, right: str, store: Callable[[DataFrame, str], DataFrame] = stored, hot_nodes: bool = False
) -> DataFrame:
    """Rows (node, component) for every node that has a link to another node.

    ``component`` is the smallest node reachable over the links of columns ``left`` and
    ``right``. Links with a null end and links of a node to itself are ignored.

    Each step re-links nodes to ever smaller ones until the graph is a set of stars; the
    number of steps grows with the logarithm of the longest chain, and ``store`` writes
    every step to the shared checkpoint folder. Set ``hot_nodes`` where one node may hold a
    large share of all links: each step then also looks for such nodes in a sample.
    """
    stars = store(
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"), F.col(left).isNotNull() & F.col(right).isNotNull())
        .toDF("u", "v", "whole")
        .where("whole and u > v")
        .select("u", "v")
        .distinct(),
        "links",
    )
    digest = None
    while True:
        row = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if row == digest or not row[0]:
            break
        digest = row
        larger = _link_larger(stars, hot_nodes)
        stars = store(_link_smaller(store(larger, "links") if hot_nodes else larger, hot_nodes), "links")
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
