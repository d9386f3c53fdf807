"""Joins that stay balanced when one key holds a large share of the rows.

A hash-partitioned join sends all rows of a key to one task. When one key (a custodian
party on a tenth of all relations, an account delivered again and again, or simply the
null key) holds a large share of the rows, that task becomes the whole job.
``spread_join`` avoids it without relying on run-time statistics:

1. ``hot_keys`` estimates the heaviest keys of the row side from a seeded sample, and
   how many buckets each needs. The estimate is made once, before the join is planned,
   and both sides use the same rows of it: a hot key missed or a cold key included
   changes speed, never the result. At most ``max_keys`` keys are kept, so the set that
   is broadcast has a fixed size bound.
2. Rows of a hot key, and rows with a null key (which match nothing), get a salt from
   a hash of their values and their input partition, spreading them over the key's
   buckets; all other rows get salt 0. The salt is the same when a lost task is
   recomputed, and exact copies are spread across input partitions.
3. Lookup rows of a hot key are copied once per bucket; all others keep salt 0.
4. The join runs on (key, salt), so every bucket of a hot key meets its own copy of
   the key's lookup rows, and no bucket holds more than its share. Only hot keys' lookup
   rows are copied; a key hot on both sides yields rows times lookup rows in any plan,
   so the copies stay small next to its output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with about this many rows or more is spread over several tasks.
HOT_KEY_ROWS = 10_000
# At most this many keys are treated as hot (the heaviest ones); the set is broadcast.
MAX_HOT_KEYS = 10_000
# Fewest buckets a hot key's rows are spread over.
SALTS = 32
# A heavier key gets one more bucket for each of this many rows.
BUCKET_ROWS = 250_000
# Buckets for rows with a null key. They match nothing, so no lookup row is copied for them.
NULL_SALTS = 1 << 20
# Share of the rows sampled to find hot keys.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 17


def hot_keys(
    rows: DataFrame,
    key: str,
    min_rows: int = HOT_KEY_ROWS,
    max_keys: int = MAX_HOT_KEYS,
    fraction: float = SAMPLE_FRACTION,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """The (at most ``max_keys``) non-null keys estimated to hold ``min_rows`` rows or more.

    ``_buckets`` is the number of buckets for each key's rows: ``SALTS``, plus one for each
    ``bucket_rows`` estimated rows. Counted on a seeded sample, so the cost is a fraction of
    a scan of the key column. The count runs here, once; the result is a local table, so
    every use of it sees the same keys.
    """
    threshold = max(1, int(min_rows * fraction * 0.5))
    counts = (
        rows.select(key)
        .where(F.col(key).isNotNull())
        .sample(fraction=fraction, seed=SAMPLE_SEED)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_sampled"))
        .where(F.col("_sampled") >= threshold)
    )
    buckets = (F.lit(SALTS) + F.floor(F.col("_sampled") / F.lit(fraction * bucket_rows))).cast("int")
    heaviest = counts.orderBy(F.col("_sampled").desc(), F.col(key)).limit(max_keys)
    found = heaviest.select(key, buckets.alias("_buckets"))
    return rows.sparkSession.createDataFrame(found.toArrow(), found.schema)


def hot_flags(hot: DataFrame, key: str) -> DataFrame:
    """The hot keys marked ``_hot``, for a broadcast join (the set has at most ``MAX_HOT_KEYS`` rows).

    ``_buckets`` is ``SALTS`` where ``hot`` does not state it.
    """
    buckets = F.col("_buckets") if "_buckets" in hot.columns else F.lit(SALTS)
    return F.broadcast(hot.select(key, F.lit(True).alias("_hot"), buckets.alias("_buckets")))


def _buckets(salts: int | None) -> Column:
    return F.col("_buckets") if salts is None else F.lit(salts)


def salt_rows(
    df: DataFrame, key: str, flags: DataFrame, salts: int | None = None, column: str = "_salt"
) -> DataFrame:
    """``df`` plus ``column``: rows of a hot or null key get a bucket from a hash of their
    values and input partition (the same on a retried task), all other rows 0.

    ``salts`` sets one number of buckets for all of them instead of each key's own.
    """
    tagged = df.join(flags, key, "left")
    mixed = F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in df.columns])
    bucket = (
        F.when(F.col(key).isNull(), F.pmod(mixed, F.lit(salts or NULL_SALTS)))
        .when(F.col("_hot").isNotNull(), F.pmod(mixed, _buckets(salts)))
        .otherwise(F.lit(0))
    )
    return tagged.select(*df.columns, bucket.cast("int").alias(column))


def salt_copies(
    df: DataFrame, key: str, flags: DataFrame, salts: int | None = None, column: str = "_salt"
) -> DataFrame:
    """``df`` plus ``column``: rows of a hot key are copied once per bucket, all others get 0."""
    tagged = df.join(flags, key, "left")
    copies = F.when(F.col("_hot").isNotNull(), F.sequence(F.lit(0), _buckets(salts) - 1)).otherwise(F.array(F.lit(0)))
    return tagged.select(*df.columns, F.explode(copies).alias(column))


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    *,
    also: Sequence[str] = (),
    hot: DataFrame | None = None,
    salts: int | None = None,
) -> DataFrame:
    """Equi-join ``rows`` with ``lookup`` on ``key`` (and ``also``), spreading hot and null keys.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``; the result equals
    ``rows.join(lookup, [key, *also], how)``: the join columns first, then the other
    columns of ``rows`` and of ``lookup``; semi and anti joins keep ``rows``' columns in
    their own order. ``hot`` defaults to ``hot_keys(rows, key)``.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    flags = hot_flags(hot_keys(rows, key) if hot is None else hot, key)
    left = salt_rows(rows, key, flags, salts)
    right = salt_copies(lookup, key, flags, salts)
    joined = left.join(right, [key, *also, "_salt"], how)
    if how in ("left_semi", "left_anti"):
        return joined.select(*rows.columns)
    on = [key, *also]
    return joined.select(
        *on,
        *[c for c in rows.columns if c not in on],
        *[c for c in lookup.columns if c not in on],
    )
