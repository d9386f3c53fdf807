"""Hard negatives: for an anchor and a row like it, rows of other labels that score nearly as high.

Scores are exact inner products of integer vectors, though they come from float32 matrix
products, which are the fastest a processor has. A residue number system makes that
possible: both matrices are reduced modulo several small primes, so that no sum exceeds
the integers that float32 holds exactly, and the signed score is put together again from
its residues (Chinese remaindering).

Anchors and rows meet as blocks. Only the blocks of anchors are copied, once for each
block of rows; a task holds one block of each. Anchors are always shuffled: Spark
estimates the size of their copies without the copying and would collect them on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefeed.config import stored, temporary_tables

#: Vectors in a block, on average.
BLOCK_ROWS = 4096
#: Scores that are held at once while blocks are compared.
TILE_SCORES = 1 << 20
#: Float32 holds all integers up to this one.
EXACT = 1 << 24
#: Components that are multiplied at once, so that the primes needn't be tiny.
SLICE = 4096
#: Vectors with a squared length beyond this take no part: a hundred times their scores would exceed 64 bits.
LARGEST_SQUARE = float(1 << 56)

_NONE = np.iinfo(np.int64).min


@cache
def _primes(components: int) -> list[int]:
    """Primes, largest first, whose centred residues give exact sums of so many products."""
    most = 2 * int((EXACT // components) ** 0.5) + 1
    sieve = np.ones(most + 1, bool)
    sieve[:3] = False
    sieve[4::2] = False
    for i in range(3, int(most**0.5) + 1, 2):
        sieve[i * i :: i] = False
    return np.flatnonzero(sieve)[::-1].tolist()


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues from -(prime - 1) / 2 to (prime - 1) / 2."""
    return (values + prime // 2) % prime - prime // 2


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two int64 matrices, if they fit in 64 bits."""
    width = left.shape[1]
    if not width or not len(left) or not len(right):
        return np.zeros((len(left), len(right)), np.int64)
    # No score is larger than the product of the two greatest lengths.
    reach = np.prod([np.sqrt((m.astype(np.float64) ** 2).sum(1).max()) for m in (left, right)])
    primes, product = [], 1
    for prime in _primes(min(width, SLICE)):
        if product > 2.001 * reach + 2:
            break
        primes.append(prime)
        product *= prime
    # Digits in the mixed radix of the primes; centred digits give signed numbers.
    scores, digits, weight = np.zeros((len(left), len(right)), np.int64), [], 1
    for prime in primes:
        a, b = (_centred(m, prime).astype(np.float32) for m in (left, right))
        digit = np.zeros(scores.shape, np.int32)
        for first in range(0, width, SLICE):
            part = a[:, first : first + SLICE] @ b[:, first : first + SLICE].T
            digit = (digit + part.astype(np.int32)) % prime
        for earlier, base in digits:
            digit = (digit - earlier) % prime * pow(base, -1, prime) % prime
        digit = _centred(digit, prime)
        digits.append((digit, prime))
        scores += digit * np.int64(weight if weight < 1 << 63 else weight - (1 << 64))
        weight = weight * prime % (1 << 64)
    return scores


def _highest(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(lines, columns, scores) of the ``count`` highest scores of each line; of equal ones, the first. Clears them."""
    found = []
    lines = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        columns = scores[lines].argmax(1)
        best = scores[lines, columns]
        alive = best != _NONE
        lines, columns, best = lines[alive], columns[alive], best[alive]
        found.append((lines, columns, best))
        scores[lines, columns] = _NONE
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _block(rows: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, labels, vectors) of a block."""
    ids, labels, vectors = (rows.field(name) for name in ("vec_id", "label", "vector"))
    return ids.to_numpy(), labels.to_numpy(), vectors.flatten().to_numpy().astype(np.int64).reshape(len(rows), -1 if len(vectors.flatten()) else 0)


def _compared(names: list[str], select):
    """A map over pairs of blocks: ``select`` is given the scores of some anchors at a time."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchors, rows in zip(batch["anchors"], batch["others"], strict=True):
                ids, labels, vectors = _block(rows.values)
                anchor_ids, anchor_labels, anchor_vectors = _block(anchors.values)
                step = max(1, TILE_SCORES // len(ids))
                for first in range(0, len(anchor_ids), step):
                    part = slice(first, first + step)
                    scores = exact_scores(anchor_vectors[part], vectors)
                    same = anchor_labels[part, None] == labels
                    columns = select(anchors.values[part], anchor_ids[part], ids, scores, same)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return compare


def _positives(count: int):
    def select(_, anchor_ids, ids, scores, same):
        scores = np.where(same & (anchor_ids[:, None] != ids), scores, _NONE)
        lines, columns, found = _highest(scores, count)
        return anchor_ids[lines], ids[columns], found

    return _compared(["anchor_id", "positive_id", "positive_score"], select)


def _negatives(count: int, low: int, high: int):
    def select(anchors, anchor_ids, ids, scores, same):
        positives = anchors.field("positives")
        lengths = positives.value_lengths().to_numpy()
        flat = positives.flatten()
        # One line for each positive of each anchor.
        line = np.repeat(np.arange(len(anchor_ids)), lengths)
        positive_ids, positive_scores = flat.field("positive_id").to_numpy(), flat.field("positive_score").to_numpy()
        found = []
        step = max(1, TILE_SCORES // len(ids))
        for first in range(0, len(line), step):
            at = line[first : first + step]
            bound, score = positive_scores[first : first + step, None], scores[at]
            inside = ~same[at] & (low * bound <= 100 * score) & (100 * score <= high * bound)
            lines, columns, best = _highest(np.where(inside, score, _NONE), count)
            found.append((anchor_ids[at][lines], positive_ids[first + lines], bound[lines, 0], ids[columns], best))
        return [np.concatenate(part) for part in zip(*found, strict=True)]

    return _compared(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], select)


def _integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows (vec_id, label, vector) that take part, one for each id."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    square = F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x)
    return (
        # NaN counts as larger than any number, and a null component makes the sum null.
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (square < LARGEST_SQUARE))
        .select("vec_id", F.struct(F.col("label").cast("long").alias("label"), F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector")).alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )


def _blocks(rows: DataFrame, name: str, blocks: int) -> DataFrame:
    """Rows (width, block, ``name``): vectors of one length, dealt by a hash of their ids, in order of id."""
    return rows.groupBy(F.size("vector").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct(*rows.columns))).alias(name)
    )


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; ``anchors`` says which rows are anchors.
    Components are multiplied by ``scale`` and rounded down, and a score is the inner
    product of two such vectors. Higher scores come first, equal ones by smaller vec_id.
    An anchor's positives are its first ``positives`` other rows of its label. Its hard
    negatives for a positive are the first ``negatives`` rows of other labels with scores
    from ``window[0]`` to ``window[1]`` percent of the positive's.

    Rows take no part if their id, label or vector is null, if a component is null or not
    finite, or if scores would exceed 64 bits (``LARGEST_SQUARE``). Of rows that repeat an
    id, the one with the smallest label and vector counts. Vectors of different lengths
    have no score. Other columns are ignored.
    """
    with temporary_tables(vectors.sparkSession) as store:
        rows = store(_integer_vectors(vectors.select("vec_id", "label", "embedding"), scale), "vectors")
        chosen = store(rows.where(anchors), "anchors")
        row_blocks, anchor_blocks = (-(-table.count() // BLOCK_ROWS) or 1 for table in (rows, chosen))
        others = store(_blocks(rows, "others", row_blocks), "blocks")

        def compared(chosen: DataFrame, compare, schema: str) -> DataFrame:
            # Each block of anchors meets every block of rows.
            copies = _blocks(chosen, "anchors", anchor_blocks).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
            return others.join(copies.hint("merge"), ["width", "block"]).select("anchors", "others").mapInArrow(compare, schema)

        near = compared(chosen, _positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
        order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
        near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
        near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
        chosen = chosen.join(near.hint("merge"), F.col("anchor_id") == F.col("vec_id")).select(*chosen.columns, "positives")

        found = compared(
            chosen, _negatives(negatives, *window),
            "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
        )
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
        return stored(found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "hard-negatives")
