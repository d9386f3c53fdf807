"""Sharding of documents over fixed virtual slots.

A document's id is hashed into one of a few thousand virtual slots; that never changes. A
small table, the slot map, says which shard holds each slot. It is made from the bytes in
each slot, so that shards get nearly equal sizes, and every version of it is kept. When
shards are added or have grown apart, ``rebalance`` edits the map: only slots that
overfill their shard move, and only their documents have to be copied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Number of virtual slots. It bounds the size of a slot map and must stay the same for all versions of it.
SLOTS = 4096
#: Bytes that a document takes besides its text.
RECORD_BYTES = 8
#: Columns that ``place`` adds.
PLACE = ("virtual_slot", "shard", "slot")


def record_size(text: Column) -> Column:
    """Bytes of a document: those of its UTF-8 text, if any, and ``RECORD_BYTES``."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES


def virtual_slot(doc_id: Column, text: Column) -> Column:
    """The virtual slot of a document: by its id, or by its text where it has no id."""
    return F.pmod(F.xxhash64(doc_id, F.when(doc_id.isNull(), text)), F.lit(SLOTS)).cast("int")


def slot_sizes(docs: DataFrame) -> DataFrame:
    """Rows (virtual_slot, rows, bytes) for every virtual slot, empty ones included."""
    filled = docs.groupBy(virtual_slot(F.col("doc_id"), F.col("text")).alias("virtual_slot")).agg(
        F.count("*").alias("rows"), F.sum(record_size(F.col("text"))).alias("bytes")
    )
    return (
        docs.sparkSession.range(SLOTS)
        .select(F.col("id").cast("int").alias("virtual_slot"))
        .join(filled, "virtual_slot", "left")
        .fillna(0, ["rows", "bytes"])
    )


def _fill_lightest(kept: DataFrame, free: DataFrame, shards: int) -> DataFrame:
    """Rows (virtual_slot, shard): each free slot, the largest first, goes to the shard with the fewest bytes so far.

    Both inputs have at most ``SLOTS`` rows; ``kept`` holds the slots that stay in their shards.
    """
    shard_loads = (
        kept.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
        .join(kept.groupBy("shard").agg(F.sum("bytes").alias("bytes")), "shard", "left")
        .select(F.struct(F.coalesce("bytes", F.lit(0)).alias("bytes"), "shard").alias("load"), F.lit(None).cast("struct<bytes:bigint,virtual_slot:int>").alias("free"))
    )
    slots = free.select(F.lit(None).cast("struct<bytes:bigint,shard:int>").alias("load"), F.struct("bytes", "virtual_slot").alias("free"))
    # Lists leave out nulls, so each gets its own kind of row.
    lists = shard_loads.unionByName(slots).agg(
        F.sort_array(F.collect_list("load")).alias("loads"), F.sort_array(F.collect_list("free"), asc=False).alias("queue")
    )

    def give(state: Column, slot: Column) -> Column:
        lightest = state["loads"][0]
        heavier = F.struct((lightest["bytes"] + slot["bytes"]).alias("bytes"), lightest["shard"].alias("shard"))
        return F.struct(
            F.sort_array(F.concat(F.slice(state["loads"], 2, shards), F.array(heavier))).alias("loads"),
            F.concat(state["given"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), lightest["shard"].alias("shard")))).alias("given"),
        )

    nothing = F.array().cast("array<struct<virtual_slot:int,shard:int>>")
    given = F.aggregate("queue", F.struct("loads", nothing.alias("given")), give, lambda state: state["given"])
    return lists.select(F.inline(given))


def rebalance(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """A slot map for ``shards`` shards: rows (virtual_slot, shard, rows, bytes, first_row).

    With a ``previous`` map, a slot stays where it was as long as the larger slots of its
    shard leave room for it within an equal share of all bytes; the others move. Empty
    slots stay, or are dealt evenly. ``first_row`` is the number of documents in the
    smaller slots of the same shard.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    if previous is None:
        placed = sizes.withColumn("old", F.lit(None).cast("int"))
    else:
        placed = sizes.join(previous.select("virtual_slot", F.col("shard").alias("old")).where(F.col("old") < shards), "virtual_slot", "left")
    larger_first = Window.partitionBy("old").orderBy(F.desc("bytes"), "virtual_slot")
    # One window over all slots, of which there are few.
    share = F.ceil(F.sum("bytes").over(Window.partitionBy()) / shards)
    placed = placed.withColumn("filled", F.sum("bytes").over(larger_first)).withColumn("share", share)
    empty = placed.where("bytes = 0").select("virtual_slot", F.coalesce("old", F.col("virtual_slot") % shards).alias("shard"))
    kept = placed.where("bytes > 0 AND old IS NOT NULL AND filled <= share").select("virtual_slot", F.col("old").alias("shard"), "bytes")
    free = placed.where("bytes > 0 AND (old IS NULL OR filled > share)")
    parts = [empty, kept.drop("bytes"), _fill_lightest(kept, free, shards)]
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    return (
        reduce(DataFrame.unionByName, parts).join(sizes, "virtual_slot")
        .select("virtual_slot", "shard", "rows", "bytes", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_row"))
    )


def store_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Keep ``slot_map`` as a new version in ``folder``; a version that exists is never replaced."""
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")
    return read_map(slot_map.sparkSession, folder, version)


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The slot map of a version, or the newest one."""
    maps = spark.read.parquet(folder)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.where(F.col("version") == version)


def place(docs: DataFrame, slot_map: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with the columns ``virtual_slot``, ``shard`` and ``slot``.

    ``slot`` numbers the documents of a shard from 0 without gaps, if the map was made from
    the sizes of these documents. Null texts take no bytes. Rows without an id are placed
    by their text; rows that repeat an id share a virtual slot. Columns of ``docs`` that
    have a name of the added ones are replaced.
    """
    rows = docs.select(F.struct("*").alias("doc"), virtual_slot(F.col("doc_id"), F.col("text")).alias("virtual_slot"))
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc.doc_id", F.xxhash64("doc.text"))
    numbered = rows.withColumn("number", F.row_number().over(in_slot))
    # A slot map has at most ``SLOTS`` rows.
    placed = numbered.join(F.broadcast(slot_map.select("virtual_slot", "shard", "first_row")), "virtual_slot")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in PLACE]
    return placed.select(*kept, "virtual_slot", "shard", (F.col("first_row") + F.col("number") - 1).alias("slot"))


def write_shards(docs: DataFrame, slot_map: DataFrame, folder: str) -> DataFrame:
    """Write all documents as Parquet, one subfolder of ``folder`` for each shard, and read them back."""
    placed = place(docs, slot_map)
    placed.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder).select(placed.columns)
