"""Text quality scored by a generalised additive model with pairwise interactions.

A document's score is a sum of lookups: one table for each measure of its text and one
for each chosen pair of measures. The tables are learned by boosting: shallow trees over
one measure are fitted in turn, cycling through the measures, and each tree is added to
its measure's table; trees over pairs then explain what is left. Scoring bins the
measures and adds the tables' values, for all texts of a batch at once.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed.llm import words
from changefeed.llm.labelled import held_out, labelled_sample

#: At most so many labelled documents are used to fit the model.
SAMPLE_DOCUMENTS = 20_000

BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 60
LEARNING_RATE = 0.2
SMOOTHING = 5.0

MEASURES = ("words", "word_length", "symbols", "digits", "capitals", "repeats_previous", "repeats_second", "distinct", "commonest", "line_words")


def measures(texts: pa.Array) -> np.ndarray:
    """A row of ``MEASURES`` for each text; an empty text has zeros."""
    rows = []
    for raw, run in zip(words.text_runs(texts), words.word_runs(texts, words.SPACED), strict=True):
        hashes = words.word_hashes(run)
        sizes = np.maximum(np.diff(raw.offsets), 1)
        counts = np.diff(run.bounds)
        some = np.maximum(counts, 1)

        def share(mask, edges, total):
            sums = np.concatenate(([0], np.cumsum(mask)))
            return (sums[edges[1:]] - sums[edges[:-1]]) / total

        data = raw.data
        letters = words.ALPHANUMERIC[run.data]
        digits = (data >= 0x30) & (data <= 0x39)
        plain = letters | np.isin(data, np.frombuffer(b" \n\r\t.,;:'\"!?()-", np.uint8))
        same = [np.concatenate((np.zeros(k, bool), hashes[k:] == hashes[:-k]))[: len(hashes)] for k in (1, 2)]
        distinct, commonest = np.zeros(len(counts)), np.zeros(len(counts))
        for i, (first, last) in enumerate(zip(run.bounds[:-1].tolist(), run.bounds[1:].tolist(), strict=True)):
            if last > first:
                ordered = np.sort(hashes[first:last])
                ends = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True))
                distinct[i], commonest[i] = len(ends), np.diff(ends, prepend=-1).max()
        lines = share(data == 0x0A, raw.offsets, 1) + 1
        rows.append(
            np.column_stack(
                (
                    np.log1p(counts), share(letters, raw.offsets, some), share(~plain, raw.offsets, sizes), share(digits, raw.offsets, sizes),
                    share((data >= 0x41) & (data <= 0x5A), raw.offsets, sizes), share(same[0], run.bounds, some), share(same[1], run.bounds, some),
                    distinct / some, commonest / some, counts / lines,
                )
            )
        )
    return np.concatenate(rows) if rows else np.empty((0, len(MEASURES)))


class AdditiveModel(NamedTuple):
    """Bin edges of each measure, and the tables whose values are added up."""

    edges: list[np.ndarray]
    start: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, v, "right") for e, v in zip(self.edges, values.T, strict=True)])

    def scores(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of measures."""
        bins = self.bins(values)
        total = self.start + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[_coarse(bins[:, i]), _coarse(bins[:, j])]
        return 1 / (1 + np.exp(-total))


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """The value of each bin in a tree of ``depth`` levels fitted to the bins' summed gradients."""
    g, w = gradient.sum(), weight.sum()
    value = np.full(len(gradient), g / (w + SMOOTHING))
    if depth == 0 or len(gradient) < 2:
        return value
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = left_g**2 / (left_w + SMOOTHING) + (g - left_g) ** 2 / (w - left_w + SMOOTHING)
    cut = int(np.argmax(gain)) + 1
    if gain[cut - 1] <= g**2 / (w + SMOOTHING) + 1e-9:
        return value
    return np.concatenate((_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """(gain, values) of the best tree with one cut on each of two measures."""
    best = (-1.0, np.zeros_like(gradient))
    for i in range(1, PAIR_BINS):
        for j in range(1, PAIR_BINS):
            gain, values = 0.0, np.empty_like(gradient)
            for a in (slice(None, i), slice(i, None)):
                for b in (slice(None, j), slice(j, None)):
                    g, w = gradient[a, b].sum(), weight[a, b].sum() + SMOOTHING
                    gain += g * g / w
                    values[a, b] = g / w
            if gain > best[0]:
                best = (gain, values)
    return best


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables from rows of measures and their 0 or 1 labels.

    Without rows, every score is 0.5.
    """
    count = values.shape[1]
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.quantile(v, quantiles) if len(v) else np.zeros(BINS - 1) for v in values.T]
    start = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    model = AdditiveModel(edges, start, np.zeros((count, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    bins = model.bins(values)
    total = np.full(len(labels), start)

    def slopes(cells, size):
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - chance, size), np.bincount(cells, chance * (1 - chance), size)

    for _ in range(ROUNDS):
        for i in range(count):
            step = LEARNING_RATE * _tree(*slopes(bins[:, i], BINS), depth=2)
            model.tables[i] += step
            total += step[bins[:, i]]

    def pair_slopes(i, j):
        cells = _coarse(bins[:, i]) * PAIR_BINS + _coarse(bins[:, j])
        return cells, *(s.reshape(PAIR_BINS, PAIR_BINS) for s in slopes(cells, PAIR_BINS**2))

    gains = {pair: _pair_tree(*pair_slopes(*pair)[1:])[0] for pair in combinations(range(count), 2)}
    pairs = sorted(gains, key=lambda pair: -gains[pair])[:PAIRS]
    pair_tables = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(ROUNDS // 4):
        for table, pair in zip(pair_tables, pairs, strict=True):
            cells, gradient, weight = pair_slopes(*pair)
            step = LEARNING_RATE * _pair_tree(gradient, weight)[1]
            table += step
            total += step.ravel()[cells]
    return model._replace(pairs=pairs, pair_tables=pair_tables)


def fit_quality(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit the model to ``labels`` (doc_id, quality) on a bounded sample of labelled documents."""

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def measured(texts: pa.Array) -> pa.Array:
        values = measures(texts)
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(MEASURES), values.ravel())

    sample = labelled_sample(docs, labels, "quality", SAMPLE_DOCUMENTS)
    rows = sample.select(measured("text").alias("values"), "label").toPandas()
    return fit(np.array(rows["values"].tolist(), float).reshape(-1, len(MEASURES)), rows["label"].to_numpy(float))


def quality_score(model: AdditiveModel, text: str = "text") -> Column:
    """The probability that a text is of good quality; null and empty texts get a score too."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(measures(texts)))

    return score(F.col(text))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Rows (doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text).

    ``held_out`` marks the fifth of all ids whose labels are never used in fitting;
    ``predicted`` is 1 where the score reaches ``threshold``. A row without an id is scored
    and not held out. Other columns are ignored.
    """
    model = fit_quality(docs, labels)
    return docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    return docs.where(quality_score(fit_quality(docs, labels)) >= threshold)
