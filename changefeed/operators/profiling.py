"""Generic profiling operators: repeats, unmatched keys, per-day counts, key fan-out.

All are aggregations with a map-side partial step, so a key or a group of copies
holding a large share of the rows is combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefeed.operators.skew import spread_join


def duplicate_summary(df: DataFrame, name: str) -> DataFrame:
    """One row: ``name``, ``row_count``, ``distinct_rows`` and ``repeated``.

    Rows are compared on every column, nulls equal to each other and text exactly.
    Copies are first counted per distinct row, so the shuffle carries one row per
    distinct row and task, however many copies there are.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.lit(name).alias("name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select("name", "row_count", "distinct_rows", (F.col("row_count") - F.col("distinct_rows")).alias("repeated"))


def rows_without_match(rows: DataFrame, other: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is null or equals no ``other_key`` of ``other``.

    A left anti join against the distinct keys of ``other``; hot and null keys of
    ``rows`` are spread over several tasks, and every column of ``rows`` is kept unchanged.
    """
    other_key = other_key or key
    keys = other.select(F.col(other_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return spread_join(rows, keys, key, "left_anti")


def per_day_counts(df: DataFrame, name: str, id_column: str, day_column: str = "load_date") -> DataFrame:
    """Per day: ``name``, the day, ``row_count`` (repeats counted) and distinct non-null ``ids``."""
    return df.groupBy(day_column).agg(
        F.lit(name).alias("name"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct(id_column).cast("bigint").alias("ids"),
    ).select("name", day_column, "row_count", "ids")


def fan_out_histogram(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """For the distinct non-null ``key`` values of ``parents``: how many have n children.

    ``relations`` is n (0 for a parent without children), ``accounts`` the number of
    parent keys with that n. Both sides are reduced to one row per key before the join,
    and the join reuses that partitioning.
    """
    parent_keys = parents.select(key).where(F.col(key).isNotNull()).distinct()
    child_counts = children.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    joined = parent_keys.join(child_counts, key, "left")
    return (
        joined.groupBy(F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("relations"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("accounts"))
    )


def top_by_distinct(df: DataFrame, key: str, counted: str, n: int, count_name: str) -> DataFrame:
    """The ``n`` keys with the most distinct non-null ``counted`` values, ranked 1..n.

    Ties go to the smaller key. Pairs are made distinct first (spreading a hot key over
    many tasks), then counted per key; only the top ``n`` rows reach the final ranking.
    """
    pairs = df.where(F.col(key).isNotNull()).select(key, counted).distinct()
    counts = pairs.groupBy(key).agg(F.count(counted).cast("bigint").alias(count_name))
    top = counts.orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col(count_name).desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, count_name)


def stack_metrics(row: DataFrame, metrics: Sequence[str], name_col: str = "metric",
                  value_col: str = "value") -> DataFrame:
    """Turn a one-row frame of named numbers into rows of (``name_col``, ``value_col``)."""
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS BIGINT)" for m in metrics)
    return row.selectExpr(f"stack({len(metrics)}, {pairs}) AS ({name_col}, {value_col})")


def value_drift(df: DataFrame, name: str, day: str = "load_date") -> DataFrame:
    """Rows (feed, column_name, load_date, overlap, new_rows): how each day's values differ from those of all days before.

    ``overlap`` adds up, over the values of a column, the smaller of the value's shares of
    the day's rows and of all earlier rows: 1 for the same mix, 0 for nothing in common.
    ``new_rows`` counts the day's rows whose value is new. Null is a value; times are compared
    as instants; rows without a day are left out, and the first day has nothing to compare.

    Rows are counted per value and day inside each task first, so a value that most rows
    share is one small row there. Shares are added up as whole numbers over a common
    denominator, which gives the same result in any order.
    """
    dated = df.where(F.col(day).isNotNull())
    instants = {f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp"}
    cells = [
        F.struct(F.lit(c).alias("column_name"), (F.unix_micros(c) if c in instants else F.col(c)).cast("string").alias("value"))
        for c in df.columns if c != day
    ]
    counts = dated.select(F.col(day).alias("load_date"), F.explode(F.array(*cells)).alias("cell")).groupBy("load_date", "cell.column_name", "cell.value").agg(
        F.count("*").alias("rows")
    )
    before = (Window.unboundedPreceding, -1)
    known = F.coalesce(F.sum("rows").over(Window.partitionBy("column_name", "value").orderBy("load_date").rowsBetween(*before)), F.lit(0))
    # One row for each delivery day.
    days = dated.groupBy(F.col(day).alias("load_date")).agg(F.count("*").alias("day_rows"))
    days = days.withColumn("earlier_rows", F.sum("day_rows").over(Window.orderBy("load_date").rowsBetween(*before))).where("earlier_rows IS NOT NULL")

    def product(a: str, b: str) -> Column:
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(18,0)")

    shared = F.sum(F.least(product("rows", "earlier_rows"), product("known", "day_rows")))
    return (
        counts.withColumn("known", known).join(days, "load_date")
        .groupBy("column_name", "load_date")
        .agg(
            (shared.cast("double") / F.first(product("day_rows", "earlier_rows")).cast("double")).alias("overlap"),
            F.sum(F.when(F.col("known") == 0, F.col("rows")).otherwise(0)).alias("new_rows"),
        )
        .select(F.lit(name).alias("feed"), "column_name", "load_date", "overlap", "new_rows")
    )
