"""Telling, without a join, which rows surely have no match in another table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the map that ``split_by_presence`` broadcasts.
FILTER_WORDS = 1 << 17


def split_by_presence(rows: DataFrame, key: Column, present: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be in ``present``, and those whose key surely is not.

    ``key`` is a 64-bit hash and ``present`` has one column of such hashes. Only the first part
    needs a join, so wide rows of the second one are not shuffled. There is one bit for each
    hash, in at most ``FILTER_WORDS`` rows.
    """
    def word(of: Column) -> Column:
        return F.pmod(F.shiftright(of, 6), F.lit(FILTER_WORDS)).cast("int")

    def bit(of: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), of.bitwiseAND(F.lit(63)).cast("int"))

    hashes = F.col("hash")
    bits = present.toDF("hash").groupBy(word(hashes).alias("word")).agg(F.bit_or(bit(hashes)).alias("bits")).select(F.struct("word", "bits").alias("_filter"))
    tested = rows.join(F.broadcast(bits), word(key) == F.col("_filter.word"), "left")
    passes = F.coalesce(F.col("_filter.bits").bitwiseAND(bit(key)) != 0, F.lit(False))
    return tested.where(passes).drop("_filter"), tested.where(~passes).drop("_filter")
