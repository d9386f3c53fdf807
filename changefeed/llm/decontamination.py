"""Documents that hold passages of a benchmark, found by joining spaced seeds.

A seed is a window of words of which a mask ignores some, so that a passage still matches
where words at the ignored places were replaced. The masks are chosen so that every tolerated
passage has a seed, wherever its replaced words stand. Seeds of the documents are joined with
those of the benchmark items; each carries the words around it, which are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed.config import stored
from changefeed.llm import words
from changefeed.llm.membership import may_be_present, membership_map
from changefeed.operators.skew import spread_join

#: Masks over eight consecutive words: 1 counts, 0 is ignored.
MASKS = ("01101110", "10011101", "11010011", "11011010")
SPAN = len(MASKS[0])
#: A passage is held by a document if, of so many consecutive words, this share is equal.
OVERLAP_WORDS = 13
OVERLAP_SHARE = 0.8

# A passage around a seed reaches so many words further on either side.
_REACH = OVERLAP_WORDS - SPAN
_AROUND = SPAN + 2 * _REACH


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The seed of each window of ``SPAN`` words under ``mask``."""
    count = max(0, len(hashes) - SPAN + 1)
    total = np.full(count, MASKS.index(mask) + 1, np.uint64)
    for place, counts in enumerate(mask):
        if counts == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[place : place + count]
    return words.mix(total)


def _seed_table(texts: DataFrame, prefix: str, present: np.ndarray | None = None) -> DataFrame:
    """A row for each seed of the column ``text``, with all other columns.

    Added are the seed, its place in the text, the text's number of words and the words around
    the seed as hashes, 0 where the text has none. With ``present``, a map of seeds, only
    seeds that may be in it are kept. Names of added columns but ``seed`` start with ``prefix``.
    """
    others = [f for f in texts.schema.fields if f.name != "text"]
    longs = [T.StructField(name, T.LongType()) for name in ("seed", f"{prefix}place", f"{prefix}words")]
    schema = T.StructType([*others, *longs, T.StructField(f"{prefix}around", T.ArrayType(T.LongType()))])
    shared = None if present is None else texts.sparkSession.sparkContext.broadcast(present)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for run in words.word_runs(batch["text"], words.ALPHANUMERIC):
                hashes = words.word_hashes(run)
                row_of = np.repeat(np.arange(len(run.bounds) - 1), np.diff(run.bounds))
                for mask in MASKS:
                    values = seeds(hashes, mask)
                    kept = np.arange(len(values)) + SPAN <= run.bounds[row_of[: len(values)] + 1]
                    if shared is not None:
                        kept &= may_be_present(shared.value, values)
                    places = np.flatnonzero(kept)
                    rows = row_of[places]
                    first, end = run.bounds[rows], run.bounds[rows + 1]
                    near = places[:, None] + np.arange(-_REACH, SPAN + _REACH)
                    inside = (near >= first[:, None]) & (near < end[:, None])
                    around = np.where(inside, hashes[np.clip(near, 0, max(len(hashes) - 1, 0))], np.uint64(0)) if len(places) else np.empty(0, np.uint64)
                    lists = pa.ListArray.from_arrays(np.arange(len(places) + 1, dtype=np.int32) * _AROUND, around.ravel().view(np.int64))
                    columns = [batch[f.name].take(pa.array(rows + offset)) for f in others]
                    columns += [pa.array(x) for x in (values[places].view(np.int64), places - first, end - first)]
                    yield pa.RecordBatch.from_arrays([*columns, lists], schema.names)
                offset += len(run.bounds) - 1

    return texts.mapInArrow(find, schema)


@F.arrow_udf(T.StructType([T.StructField("start", T.LongType()), T.StructField("equal_words", T.LongType())]))
def _best_window(around: pa.Array, item_around: pa.Array, item_words: pa.Array) -> pa.Array:
    """Where, in the words around a seed, most words of a passage are equal, and how many."""
    document, item = (a.flatten().to_numpy().reshape(-1, _AROUND) for a in (around, item_around))
    widths = np.minimum(item_words.to_numpy(), OVERLAP_WORDS)
    missing = (document == 0) | (item == 0)
    sums = np.zeros((len(widths), _AROUND + 1), np.int64)
    # A window in which either text has ended counts as negative.
    np.cumsum(np.where(missing, -_AROUND, document == item), axis=1, out=sums[:, 1:])
    start, equal = np.zeros(len(widths), np.int64), np.zeros(len(widths), np.int64)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        windows = sums[rows, width:] - sums[rows, :-width]
        start[rows] = windows.argmax(1)
        equal[rows] = windows.max(1)
    return pa.StructArray.from_arrays([pa.array(start), pa.array(equal)], ["start", "equal_words"])


def _overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The columns of ``docs`` but its text, with item_row, item_id, word and equal_words, for each seed of an overlap."""
    items = benchmark.select(F.monotonically_increasing_id().alias("item_row"), F.col("item_id").cast("bigint"), "text")
    items = stored(_seed_table(items, "item_"), "benchmark-seeds")
    found = stored(_seed_table(docs, "", membership_map(items, "seed")), "document-seeds")
    window = _best_window("around", "item_around", "item_words")
    return (
        spread_join(found, items, "seed", "inner")
        .withColumn("window", window)
        .where(F.col("window.equal_words") >= OVERLAP_SHARE * F.least("item_words", F.lit(OVERLAP_WORDS)))
        .select(
            *[c for c in docs.columns if c != "text"], "item_row", "item_id",
            (F.col("place") - _REACH + F.col("window.start")).alias("word"), "window.equal_words",
        )
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, word, equal_words) for each benchmark item that a document repeats.

    ``docs`` has (doc_id, text), ``benchmark`` (item_id, text). ``word`` is the document's
    word, from 0, where the most similar 13 words begin (the first of equals), ``equal_words``
    how many of them are equal; items of 8 to 12 words are compared whole. Items with fewer
    words say too little and are never found, as are null and empty texts. Repeated items and
    documents are reported once for each row. Other columns are ignored.
    """
    found = _overlaps(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), benchmark)
    best = F.max(F.struct("equal_words", (-F.col("word")).alias("back"))).alias("best")
    return found.groupBy("row", "doc_id", "item_row", "item_id").agg(best).select("doc_id", "item_id", (-F.col("best.back")).alias("word"), "best.equal_words")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that repeat no benchmark item."""
    # Two hashes name a text; the stored list of them is broadcast only while it is small.
    names = [F.xxhash64("text"), F.xxhash64(F.lit(1), "text")]
    held = _overlaps(docs.select(names[0].alias("held_text"), names[1].alias("held_too"), "text"), benchmark)
    held = stored(held.select("held_text", "held_too").distinct(), "texts-with-benchmark-items")
    text = docs["text"]
    return docs.join(held, (F.xxhash64(text) == held["held_text"]) & (F.xxhash64(F.lit(1), text) == held["held_too"]), "left_anti")
