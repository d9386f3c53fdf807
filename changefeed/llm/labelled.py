"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of fitting, to measure accuracy on: a fixed fifth of all ids."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Rows (doc_id, text, label) of at most ``limit`` labelled documents outside the held-out fifth.

    The sample follows a hash of the ids, so it is spread over the corpus and the same on
    every run. Its ids are few enough, by ``limit``, to be sent to every task. Labels that
    are null, and texts without an id, are left out.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(limit)
        .dropDuplicates(["doc_id"])
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
