"""The corpus pipeline: from raw documents to a training mixture, in five stages.

Each stage works on all documents that the one before has kept. Its result is written to
the shared checkpoint folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.config import stored
from changefeed.llm.decontamination import clean_documents
from changefeed.llm.line_templates import drop_recurring_lines
from changefeed.llm.ngram_join import similar_documents
from changefeed.llm.quality import good_documents
from changefeed.llm.queries import mixed_documents
from changefeed.operators.presence import split_by_presence
from changefeed.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return good_documents(docs, read_table(spark, folder, "labels"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out of the texts that recur across documents."""
    return drop_recurring_lines(docs).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that repeat an id stay, or go, together; a row without an id stays. Most documents
    are surely no copies and are not shuffled.
    """
    copies = similar_documents(docs).where("component_id < doc_id").select(F.col("doc_id").alias("copy_id")).distinct()
    possible, single = split_by_presence(docs, F.xxhash64("doc_id"), copies.select(F.xxhash64("copy_id")))
    return possible.join(copies, possible["doc_id"] == copies["copy_id"], "left_anti").unionByName(single)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that repeat passages of benchmark items."""
    return clean_documents(docs, read_table(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Select and repeat documents to meet the weights of domains, languages and sources."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
