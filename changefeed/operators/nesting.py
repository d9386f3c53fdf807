"""Parent/child denormalisation: look up, collect and attach child rows.

These operators are generic in the key and the columns; ``operators.accounts``
applies them to accounts, relations and addresses.

Scale notes
-----------
* No join here carries a broadcast hint on data that grows. Spark broadcasts a side
  only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
  otherwise shuffles both sides, so a lookup that grows never overflows the driver.
* A hot key on the row side of a join (one party on a tenth of all relations, an
  account delivered many times, or the null key) would make one oversized task. The
  joins go through ``skew.spread_join``, which spreads hot and null keys of the row
  side over several buckets and copies only the hot keys' lookup rows.
* ``collect_children`` aggregates with a map-side partial step, so each task ships
  one partial list per key instead of one row per child.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefeed.operators.skew import hot_flags, hot_keys, salt_copies, salt_rows, spread_join


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def lookup_left_join(rows: DataFrame, lookup: DataFrame, key: str | Sequence[str], hot: DataFrame | None = None) -> DataFrame:
    """Add the ``lookup`` columns to every row with an equal ``key``.

    Left outer equi-join: a row without a match is kept once with null lookup columns,
    a key with k lookup rows repeats the row k times, and a null key matches nothing.
    The key columns appear once in the result, first. The first key column is the one
    whose hot values are spread; ``hot`` names them where finding them in ``rows`` would
    mean working these out twice.
    """
    first, *also = _keys(key)
    return spread_join(rows, lookup, first, "left", also=also, hot=hot)


def collect_children(
    rows: DataFrame,
    key: str | Sequence[str],
    fields: Sequence[str | Column],
    name: str,
    *,
    sort: bool = True,
    finish: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Group ``rows`` by ``key`` into one array of ``struct(*fields)`` per key.

    Duplicated rows stay duplicated elements and a null key forms its own group.
    With ``sort`` the elements are ordered on the whole struct (first field first,
    nulls first), so equal inputs give identical arrays in any partitioning.
    ``finish`` maps each element after the shuffle (e.g. to wrap it), so only the raw
    fields travel.
    """
    element = F.struct(*[F.col(f) if isinstance(f, str) else f for f in fields])
    collected = F.collect_list(element)
    if sort:
        collected = F.sort_array(collected)
    if finish is not None:
        collected = F.transform(collected, finish)
    return rows.groupBy(*_keys(key)).agg(collected.alias(name))


def nest_children(
    parents: DataFrame,
    rows: DataFrame,
    key: str,
    fields: Sequence[str | Column],
    name: str,
    *,
    by: Sequence[str] = (),
    sort: bool = True,
    finish: Callable[[Column], Column] | None = None,
    hot: DataFrame | None = None,
    salts: int | None = None,
    distinct_parents: bool = False,
) -> DataFrame:
    """``collect_children`` of ``rows`` attached to every parent row, in one shuffle per side.

    Every parent row survives, with ``name`` null when it has no children (or a null
    key). Children whose key names no parent are dropped. Parent keys holding a large
    share of the parent rows, and null keys, are spread over several buckets: the
    children of such a key are copied into every bucket before they are grouped, so
    each bucket's parents meet a complete array. The children are grouped by
    (key, ``by``, bucket) and the parents shuffled the same way, so the join reuses the
    grouping's partitioning instead of shuffling the arrays again. ``hot`` defaults to
    ``skew.hot_keys(parents, key)``. With ``distinct_parents`` no key has more than one parent
    row, so nothing is spread, and parents already grouped by ``key`` are not shuffled again.
    """
    if distinct_parents:
        children = collect_children(rows, [key, *by], fields, name, sort=sort, finish=finish)
        return parents.join(children, [key, *by], "left").select(key, *by, *[c for c in parents.columns if c not in (key, *by)], name)
    flags = hot_flags(hot_keys(parents, key) if hot is None else hot, key)
    children = collect_children(
        salt_copies(rows, key, flags, salts), [key, *by, "_salt"], fields, name, sort=sort, finish=finish
    )
    joined = salt_rows(parents, key, flags, salts).join(children, [key, *by, "_salt"], "left")
    return joined.select(key, *by, *[c for c in parents.columns if c not in (key, *by)], name)


def as_of_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    at: str,
    since: str,
    fields: Sequence[str],
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Each row with ``since`` and the ``fields`` of the one ``lookup`` row in force at the row's ``at``.

    In force means: same ``key``, and the latest ``since`` on or before ``at``; ties go to
    the larger ``tie_breakers`` and then the larger ``fields`` (column by column). A row
    with no such lookup row keeps null fields. Every row survives, repeats included.

    The lookup rows become one interval per key and ``since`` date, which lasts until the
    key's next date, so a row matches at most one of them: the join itself makes the pick,
    and the rows are not shuffled again. Rows of hot keys are spread over buckets.
    """
    best = (
        lookup.where(F.col(since).isNotNull())
        .groupBy(key, F.col(since).alias("_since"))
        .agg(F.max(F.struct(*tie_breakers, *fields)).alias("_picked"))
    )
    until = F.lead("_since").over(Window.partitionBy(key).orderBy("_since"))
    flags = hot_flags(hot_keys(rows, key), key)
    intervals = salt_copies(best.withColumn("_until", until), key, flags, column="_copy")
    intervals = intervals.withColumnRenamed(key, "_key")
    in_force = (F.col("_since") <= F.col(at)) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    same_key = (F.col(key) == F.col("_key")) & (F.col("_salt") == F.col("_copy"))
    joined = salt_rows(rows, key, flags).join(intervals, same_key & in_force, "left")
    return joined.select(
        *rows.columns, F.col("_since").alias(since), *[F.col("_picked")[f].alias(f) for f in fields]
    )
