"""Toxicity scored by the nearest labelled examples.

Texts are vectors of term weights (term frequency times inverse document frequency) over
the terms that tell toxic examples from clean ones. The examples nearest by cosine vote,
each with its similarity as weight. Examples lie in blocks of an index that knows the
largest weight of each term in each block; blocks that cannot hold a nearer example are
skipped, so the neighbours found are exactly the nearest ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed.config import stored
from changefeed.llm import words
from changefeed.llm.labelled import held_out, labelled_sample

#: At most so many labelled documents are examples in the index.
SAMPLE_DOCUMENTS = 20_000
#: At most so many terms make up the vectors: those whose presence tells most about the label.
TERMS = 2_048
#: Strict enough that, among a million terms, hardly one passes by chance.
LEAST_CHI_SQUARE = 30.0
#: A telling term is so many times as common, or as rare, among toxic examples as among all.
LEAST_LIFT = 2.0
NEIGHBOURS = 15
BLOCK = 64
PRIOR_VOTES = 0.5
#: Tasks that add up the counts of all others.
SUM_TASKS = 16

_LONGS = T.ArrayType(T.LongType())
_VECTOR = T.StructType([T.StructField("terms", _LONGS), T.StructField("counts", _LONGS)])


@F.arrow_udf(_LONGS)
def _distinct_terms(texts: pa.Array) -> pa.Array:
    rows = []
    for run in words.word_runs(texts, words.ALPHANUMERIC):
        hashes = words.word_hashes(run)
        rows += [words.distinct(hashes[a:b]) for a, b in zip(run.bounds[:-1], run.bounds[1:], strict=True)]
    return words.long_lists(rows)


def _telling_terms(sample: DataFrame) -> np.ndarray:
    """Hashes of the terms whose presence depends most on the label, in ascending order."""
    toxic, examples = sample.agg(F.sum("label"), F.count("*")).first()
    if not toxic or toxic == examples:
        return np.empty(0, np.uint64)
    both, in_toxic = F.col("documents"), F.col("toxic")
    difference = in_toxic * (examples - toxic) - (both - in_toxic) * toxic
    chi_square = difference.cast("double") ** 2 * examples / (both.cast("double") * (examples - both + 1) * toxic * (examples - toxic))
    lift = in_toxic * examples / (both * toxic)
    terms = (
        sample.select(F.explode(_distinct_terms("text")).alias("term"), "label")
        .groupBy("term")
        .agg(F.count("*").alias("documents"), F.sum("label").alias("toxic"))
        .where((both > 2) & ((lift >= LEAST_LIFT) | (lift <= 1 / LEAST_LIFT)))
        .select("term", chi_square.alias("chi_square"))
        .where(F.col("chi_square") >= LEAST_CHI_SQUARE)
        .orderBy(F.desc("chi_square"), "term")
        .limit(TERMS)
    )
    return np.sort(np.array([r.term for r in terms.collect()], np.int64).view(np.uint64))


def _term_counts(vocabulary: np.ndarray):
    @F.arrow_udf(_VECTOR)
    def count(texts: pa.Array) -> pa.Array:
        terms, counts = [], []
        for run in words.word_runs(texts, words.ALPHANUMERIC):
            hashes = words.word_hashes(run)
            places = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
            known = np.flatnonzero(vocabulary[places] == hashes) if len(vocabulary) else places[:0]
            places, edges = places[known], np.searchsorted(known, run.bounds)
            for first, last in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                ids, times = np.unique(places[first:last], return_counts=True)
                terms.append(ids)
                counts.append(times)
        return pa.StructArray.from_arrays([words.long_lists(terms), words.long_lists(counts)], ["terms", "counts"])

    return count


def _document_frequencies(vectors: DataFrame, vocabulary_size: int) -> np.ndarray:
    """In how many rows of ``terms`` each term occurs.

    Every task counts its rows and gives one array; these are added up in ``SUM_TASKS``
    tasks, so that the driver gets no more arrays than that.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=vocabulary_size)
        yield pa.RecordBatch.from_arrays([words.long_lists([total])], ["documents"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            total += batch["documents"].flatten().to_numpy().reshape(-1, vocabulary_size).sum(0)
        yield pa.RecordBatch.from_arrays([words.long_lists([total])], ["documents"])

    if not vocabulary_size:
        return np.zeros(0)
    counted = vectors.select("terms").mapInArrow(count, "documents array<bigint>").repartition(SUM_TASKS).mapInArrow(add, "documents array<bigint>")
    return sum((np.array(row.documents) for row in counted.collect()), np.zeros(vocabulary_size))


class ExampleIndex(NamedTuple):
    """Unit vectors of labelled examples, with the largest weight of each term in each block."""

    term_weights: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    toxic: np.ndarray
    ids: np.ndarray
    block_max: np.ndarray
    prior: float

    def nearest(self, terms: np.ndarray, counts: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(examples, similarities) of the nearest examples that share a term, nearest first."""
        if not len(terms) or not len(self.ids):
            return np.empty(0, np.int64), np.empty(0)
        query = np.zeros(len(self.term_weights))
        query[terms] = (1 + np.log(counts)) * self.term_weights[terms]
        query /= np.linalg.norm(query)
        bounds = query[terms] @ self.block_max[terms]
        examples, similarities = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(examples) == count and similarities[-1] >= bounds[block]):
                break
            first, last = block * BLOCK, min((block + 1) * BLOCK, len(self.ids))
            postings = slice(self.starts[first], self.starts[last])
            near = np.add.reduceat(query[self.terms[postings]] * self.weights[postings], self.starts[first:last] - self.starts[first])
            examples = np.concatenate((examples, np.arange(first, last)))
            similarities = np.concatenate((similarities, near))
            best = np.lexsort((examples, -similarities))[:count]
            best = best[similarities[best] > 0]
            examples, similarities = examples[best], similarities[best]
        return examples, similarities

    def score(self, examples: np.ndarray, similarities: np.ndarray) -> float:
        """The share of toxic votes, with some votes for the rate among examples without terms."""
        return (PRIOR_VOTES * self.prior + similarities @ self.toxic[examples]) / (PRIOR_VOTES + similarities.sum())


def build_index(rows: list[tuple[int, int, list[int], list[int]]], term_weights: np.ndarray) -> ExampleIndex:
    """Index examples given as (doc_id, label, terms, counts)."""
    plain = [r for r in rows if not len(r[2])]
    prior = (sum(r[1] for r in plain) + 0.1) / (len(plain) + 1)
    # Examples with the same heaviest term lie together, which keeps the bounds of blocks tight.
    vectors = []
    for doc_id, label, terms, counts in rows:
        if len(terms):
            terms = np.asarray(terms)
            weights = (1 + np.log(counts)) * term_weights[terms]
            vectors.append((int(terms[np.argmax(weights)]), doc_id, label, terms, weights / np.linalg.norm(weights)))
    vectors.sort(key=lambda v: v[:3])
    starts = np.concatenate(([0], np.cumsum([len(v[3]) for v in vectors]))).astype(np.int64)
    terms = np.concatenate([v[3] for v in vectors]) if vectors else np.empty(0, np.int64)
    weights = np.concatenate([v[4] for v in vectors]) if vectors else np.empty(0)
    block_max = np.zeros((len(term_weights), (len(vectors) + BLOCK - 1) // BLOCK))
    np.maximum.at(block_max, (terms, np.repeat(np.arange(len(vectors)) // BLOCK, np.diff(starts))), weights)
    return ExampleIndex(term_weights, starts, terms, weights, np.array([v[2] for v in vectors], float), np.array([v[1] for v in vectors], np.int64), block_max, prior)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (doc_id, held_out, score, predicted, evidence) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic) of a held-out fifth of all ids are never used. ``evidence``
    lists the ids of the three nearest examples. A text without telling terms, such as a null
    or empty one, has no neighbours; it scores the rate of toxic ones among such examples.
    Without labels of both kinds no term is telling. Other columns are ignored.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", SAMPLE_DOCUMENTS), "toxicity-examples")
    vocabulary = _telling_terms(sample)
    count_terms = _term_counts(vocabulary)
    vectors = stored(docs.select("doc_id", count_terms("text").alias("v")).select("doc_id", "v.*"), "term-counts")

    frequencies = _document_frequencies(vectors, len(vocabulary))
    term_weights = np.log((vectors.count() + 1) / (frequencies + 1)) + 0.1
    examples = sample.select("doc_id", "label", count_terms("text").alias("v")).select("doc_id", "label", "v.*")
    index = build_index([tuple(r) for r in examples.collect()], term_weights)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf(T.StructType([T.StructField("score", T.DoubleType()), T.StructField("evidence", _LONGS)]))
    def vote(terms: pa.Array, counts: pa.Array) -> pa.Array:
        scores, evidence = [], []
        for row_terms, row_counts in zip(terms.to_pylist(), counts.to_pylist(), strict=True):
            near, similarities = shared.value.nearest(np.array(row_terms, np.int64), np.array(row_counts), NEIGHBOURS)
            scores.append(shared.value.score(near, similarities))
            evidence.append(shared.value.ids[near[:3]])
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), words.long_lists(evidence)], ["score", "evidence"])

    return vectors.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), vote("terms", "counts").alias("v")).select(
        "doc_id", "held_out", "v.score", (F.col("v.score") >= 0.5).cast("int").alias("predicted"), "v.evidence"
    )
