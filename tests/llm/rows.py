"""Small tables of documents that the tests build."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark: SparkSession, texts: Iterable[tuple[int | None, str | None]], lang: str | None = "en", source: str | None = "web") -> DataFrame:
    """A documents table of the given (doc_id, text) rows."""
    return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t)) for i, t in texts], DOCUMENTS)
