"""Every stage of the corpus pipeline, and all in a row, on small invented tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from rows import documents

import corpus_pipeline as pipeline

ODD = [(None, "no id here"), (900, None), (901, ""), (902, " \n\t"), (903, "same"), (903, "same")]
COPY, LEAK = 300, 301


def prose(rng, size):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(size))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with made-up labels and benchmark items, and documents of known kinds."""
    rng, folder = random.Random(21), str(tmp_path_factory.mktemp("corpus"))
    item, banner = prose(rng, 30), prose(rng, 60)
    # One in four is junk; one in ten has a line that recurs.
    rows = [(i, " ".join(f"{w}###" for w in prose(rng, 60).split()) if i % 4 == 0 else prose(rng, 90) + f"\n{banner}" * (i % 10 == 1)) for i in range(200)]
    rows += [(COPY, rows[2][1]), (LEAK, f"{prose(rng, 60)} {item}"), *ODD]
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    return folder, rows, banner


def test_each_stage_does_its_work(spark, tables):
    folder, rows, banner = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name in ("copy_id", "leaf", "block", "score", "label", "component_id", "item_id", "tokens"):
        docs = docs.withColumn(name, F.lit("x"))
    after = {name: stage(spark, docs, folder) for name, stage in pipeline.STAGES}
    assert all(df.columns == docs.columns for name, df in after.items() if name != "source mixing")
    kept = {name: df.select("doc_id", "text").collect() for name, df in after.items()}
    ids = {name: {r.doc_id for r in found} for name, found in kept.items()}
    everything = {i for i, _ in rows}

    assert not ids["quality classifier"] & set(range(0, 200, 4)) and set(range(200)) - set(range(0, 200, 4)) <= ids["quality classifier"]
    assert not any(banner in (r.text or "") for r in kept["line dedup"]) and len(kept["line dedup"]) == len(rows)
    assert everything - ids["near duplicates"] == {COPY}
    assert everything - ids["benchmark decontamination"] == {LEAK}
    assert ids["source mixing"] and ids["source mixing"] <= everything


def test_documents_without_a_copy_are_not_shuffled(spark):
    rng = random.Random(3)
    docs = documents(spark, [(i, prose(rng, 40)) for i in range(400)] + [(None, "no id")])
    docs = docs.unionByName(docs.where("doc_id < 5").withColumn("doc_id", F.col("doc_id") + 1000))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = pipeline.keep_one_of_each_group(spark, docs, "")
        # Documents that are surely no copies take a branch of their own, without an exchange.
        branch = kept._jdf.queryExecution().optimizedPlan().children().last().toString()
        assert "LeftAnti" not in branch and "LeftOuter" in branch
        assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == list(range(400)) and kept.count() == 401
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_stages_accept_empty_tables(spark, tables):
    nothing = documents(spark, [])
    for name, stage in pipeline.STAGES:
        assert stage(spark, nothing, tables[0]).count() == 0, name


def test_all_stages_in_a_row(spark, tables):
    folder, rows, banner = tables
    found = pipeline.run(spark, folder).collect()
    assert found and not {r.doc_id for r in found} & {COPY, LEAK, *range(0, 200, 4)}
    assert not any(banner in (r.text or "") for r in found)
