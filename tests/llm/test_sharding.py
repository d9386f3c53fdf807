from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F
from rows import documents

from changefeed.llm.sharding import SLOTS, read_map, rebalance, slot_sizes, store_map, write_shards

# Invented texts of very different lengths, with repeated ones and odd rows.
ODD = [(None, "without id"), (None, "without id"), (None, None), (3, "again"), (3, "again"), (9001, None), (9002, ""), (9003, "é" * 5000)]
TEXTS = [(i, "word " * (i * i % 97)) for i in range(2000)] + ODD


def sizes_by_shard(slot_map):
    return {r.shard: r.bytes for r in slot_map.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}


def test_shard_files_hold_every_row_at_its_place(spark, scratch):
    docs = documents(spark, TEXTS).withColumn("Shard", F.lit("x")).withColumn("number", F.lit("n"))
    slot_map = store_map(rebalance(slot_sizes(docs), 7), f"{scratch}/maps", 1)
    found = write_shards(docs, slot_map, f"{scratch}/shards").collect()
    assert Counter((r.doc_id, r.text, r.number) for r in found) == Counter((i, t, "n") for i, t in TEXTS)
    places = defaultdict(list)
    for r in found:
        places[r.shard].append(r.slot)
    assert sorted(places) == list(range(7)) and all(sorted(p) == list(range(len(p))) for p in places.values())
    # A virtual slot is in one shard only, and an id in one virtual slot.
    assert len({(r.virtual_slot, r.shard) for r in found}) == len({r.virtual_slot for r in found})
    assert len({(r.doc_id, r.virtual_slot) for r in found if r.doc_id is not None}) == len({i for i, _ in TEXTS} - {None})
    sizes = Counter()
    for r in found:
        sizes[r.shard] += len((r.text or "").encode()) + 8
    assert sizes == Counter(sizes_by_shard(slot_map)) and max(sizes.values()) - min(sizes.values()) < 100


def test_a_new_shard_takes_slots_without_moving_others_about(spark, scratch):
    sizes = slot_sizes(documents(spark, TEXTS)).persist()
    store_map(rebalance(sizes, 7), scratch, 1)
    store_map(rebalance(sizes, 8, read_map(spark, scratch)), scratch, 2)
    old, new = ({r.virtual_slot: r for r in read_map(spark, scratch, version).collect()} for version in (1, None))
    assert len(old) == len(new) == SLOTS and {r.version for r in new.values()} == {2}
    total = sum(r.bytes for r in new.values())
    moved = sum(r.bytes for slot, r in new.items() if old[slot].shard != r.shard)
    assert total / 9 < moved < total / 6
    assert max(sizes_by_shard(read_map(spark, scratch)).values()) < total / 8 * 1.01
    # Fewer shards: nothing stays in those that are gone.
    assert set(sizes_by_shard(rebalance(sizes, 3, read_map(spark, scratch)))) == {0, 1, 2}
    sizes.unpersist()


def test_empty_table(spark, scratch):
    docs = documents(spark, [])
    slot_map = store_map(rebalance(slot_sizes(docs), 3), f"{scratch}/maps", 1)
    assert slot_map.count() == SLOTS and write_shards(docs, slot_map, f"{scratch}/shards").collect() == []
