"""Mixing of sources to target weights, with a token budget for every leaf of a tree.

The levels of the tree are columns of the documents, such as domain, language and source.
A node's budget is shared among its children by weight. What a child cannot fill goes to
its siblings first; only what all of them together cannot fill goes to the siblings of
their parent, and so on up. A leaf fills its budget with documents in a seeded order, and
starts over in another order, up to a number of epochs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The tree is part of a run's configuration; more leaves than this point to a wrong column.
MOST_LEAVES = 100_000
#: The order of a leaf's documents is first cut into so many slices.
SLICES = 4096

Path = tuple[str | None, ...]


def share_budgets(capacities: Mapping[Path, int], weights: Mapping[Path, float], total: float) -> dict[Path, float]:
    """The budget of each leaf, given how many tokens each can supply.

    ``weights`` has the weight of a node among its siblings, 1 where it is missing. What lies
    under a node of weight 0 is no supply.
    """
    supply: dict[Path, int] = defaultdict(int)
    children: dict[Path, set[Path]] = defaultdict(set)
    for leaf, tokens in capacities.items():
        if any(weights.get(leaf[:depth], 1.0) <= 0 for depth in range(1, len(leaf) + 1)):
            tokens = 0
        for depth in range(len(leaf), -1, -1):
            supply[leaf[:depth]] += tokens
            if depth:
                children[leaf[: depth - 1]].add(leaf[:depth])

    budgets: dict[Path, float] = {}

    def share(node: Path, budget: float) -> None:
        if node not in children:
            budgets[node] = budget
            return
        open_nodes = sorted((c for c in children[node] if weights.get(c, 1.0) > 0), key=str)
        granted = dict.fromkeys(children[node], 0.0)
        while open_nodes:
            whole = sum(weights.get(c, 1.0) for c in open_nodes)
            full = [c for c in open_nodes if budget * weights.get(c, 1.0) / whole >= supply[c]]
            if not full:
                granted |= {c: budget * weights.get(c, 1.0) / whole for c in open_nodes}
                break
            for c in full:
                granted[c] = float(supply[c])
                budget -= supply[c]
                open_nodes.remove(c)
            budget = max(budget, 0.0)
        for child, tokens in granted.items():
            share(child, tokens)

    share((), min(total, supply[()]))
    return budgets


def _place(epoch: Column, seed: int) -> Column:
    """Where a document stands in the order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch, "doc_id", "text")


def mix_sources(
    docs: DataFrame, levels: Sequence[str], weights: Mapping[Path, float], share_of_tokens: float = 0.5, epochs: int = 2, seed: int = 0
) -> DataFrame:
    """Select the rows of ``docs`` whose tokens meet the weights, with a column ``epoch`` added.

    The total budget is ``share_of_tokens`` of all tokens (words between white space). A
    document is repeated, with ``epoch`` 1, 2 and so on, where its leaf is small for its
    weight. In its last epoch a leaf takes documents in order for as long as they fit the
    budget, so it falls short by less than one document. A null in a level is a value of its
    own. Documents without text have no tokens and come along with the whole leaf or up to the
    place where its budget ends. Rows that repeat id and text stay together. A column ``epoch``
    that ``docs`` has already is replaced.
    """
    spark = docs.sparkSession
    leaf = F.to_json(F.struct(*[F.col(c).cast("string").alias(f"l{i}") for i, c in enumerate(levels)]))
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("bigint")
    keyed = docs.select("doc_id", "text", *[F.col(c).cast("string").alias(f"l{i}") for i, c in enumerate(levels)], leaf.alias("leaf"), tokens.alias("tokens"))
    names = [f"l{i}" for i in range(len(levels))]
    leaves = keyed.groupBy("leaf", *names).agg(F.sum("tokens").alias("tokens")).limit(MOST_LEAVES + 1).collect()
    if len(leaves) > MOST_LEAVES:
        raise ValueError(f"levels {list(levels)} give more than {MOST_LEAVES} leaves")
    available = {tuple(r[n] for n in names): r.tokens for r in leaves}
    budgets = share_budgets({p: t * epochs for p, t in available.items()}, weights, share_of_tokens * sum(available.values()))

    plan = []
    for row in leaves:
        budget = budgets[tuple(row[n] for n in names)]
        whole = min(epochs, int(budget // row.tokens)) if row.tokens else 0
        plan.append((row.leaf, whole, budget - whole * row.tokens))
    plan = F.broadcast(spark.createDataFrame(plan, "leaf string, whole_epochs int, rest double"))

    # Find where the last epoch of each leaf ends: first the slice, then the document in it.
    ordered = keyed.select("leaf", "doc_id", "text", "tokens").join(plan, "leaf").select(
        "leaf", "rest", "tokens", _place(F.col("whole_epochs"), seed).alias("place")
    ).withColumn("slice", F.shiftright("place", 52))
    before = Window.partitionBy("leaf").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        ordered.groupBy("leaf", "slice").agg(F.sum("tokens").alias("slice_tokens"))
        .withColumn("earlier", F.coalesce(F.sum("slice_tokens").over(before), F.lit(0)))
    )
    last = slices.join(plan, "leaf").where("earlier <= rest AND earlier + slice_tokens > rest").select("leaf", "slice", "earlier")
    so_far = Window.partitionBy("leaf").orderBy("place")
    ends = (
        ordered.join(F.broadcast(last), ["leaf", "slice"])
        .withColumn("total", F.col("earlier") + F.sum("tokens").over(so_far))
        .where("total > rest").groupBy("leaf").agg(F.min("place").alias("end"))
    )
    selection = spark.createDataFrame(plan.join(ends, "leaf", "left").select("leaf", "whole_epochs", "end").collect(), "leaf string, whole_epochs int, end bigint")
    # Longer than every column's name, so it is none of them.
    helper = "_leaf".ljust(max(map(len, docs.columns)) + 1, "_")
    chosen = selection.select(F.struct("leaf", "whole_epochs", "end").alias(helper))
    whole = F.col(f"{helper}.whole_epochs")
    partly = (whole < epochs) & (_place(whole, seed) < F.col(f"{helper}.end"))
    taken = whole + F.coalesce(partly, F.lit(False)).cast("int")
    return (
        docs.join(F.broadcast(chosen), leaf == F.col(f"{helper}.leaf"))
        .where(taken > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), taken)))
        .drop(helper)
    )
