"""The corpus operators applied to a folder of stored tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.config import scratch_folder
from changefeed.llm.chat import rotate_perspectives
from changefeed.llm.decontamination import contaminated_documents
from changefeed.llm.fingerprints import compare_fingerprints
from changefeed.llm.licenses import scan_licenses
from changefeed.llm.line_templates import drop_recurring_lines
from changefeed.llm.mixing import mix_sources
from changefeed.llm.ngram_join import similar_documents
from changefeed.llm.quality import score_quality
from changefeed.llm.sharding import rebalance, record_size, slot_sizes, store_map, write_shards
from changefeed.llm.toxicity import score_toxicity
from changefeed.tables import read_table

ARTICLE_CHARACTERS = 2000
SHARDS = 24

#: Weights among siblings; a domain, language or source that is not named has weight 1.
MIXTURE_WEIGHTS = {("article",): 2.0, ("article", "en"): 3.0, ("note", "en"): 3.0}


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group it is linked to by 85 % equal four-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"), shingle_words=4, percent=85)


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered for each of its speakers, with the spans to learn from."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licenses and rights phrases it states."""
    return scan_licenses(read_table(spark, folder, "documents"))


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how like it that of an edited text is."""
    return compare_fingerprints(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored for toxicity by its nearest labelled examples."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def _with_domain(docs: DataFrame) -> DataFrame:
    """The top level of the mixture: long articles and short notes."""
    return docs.withColumn("domain", F.when(F.length("text") >= ARTICLE_CHARACTERS, "article").otherwise("note"))


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the corpus's tokens, mixed by domain, language and source."""
    return mixed_documents(read_table(spark, folder, "documents"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` mixed to the weights below, with columns ``domain`` and ``epoch`` added."""
    return mix_sources(_with_domain(docs), ("domain", "lang", "source"), MIXTURE_WEIGHTS)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat passages of benchmark items."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored for text quality."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in shards of nearly equal size, read back from the files of the shards."""
    docs = read_table(spark, folder, "documents")
    target = scratch_folder(spark, "shards")
    slot_map = store_map(rebalance(slot_sizes(docs), SHARDS), f"{target}/maps", 1)
    return write_shards(docs, slot_map, f"{target}/documents").select(
        "doc_id", record_size(F.col("text")).alias("size"), F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
