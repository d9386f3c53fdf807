"""Document fingerprints from closed syncmers.

Of all runs of 15 bytes in a text, those are anchors whose smallest 8-byte run, by hash,
lies at either end. Whether a run is an anchor depends on its own bytes alone, so an edit
moves no anchor outside the bytes it touches. A fingerprint keeps the smallest anchor in
each of 64 ranges of hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed.llm import words

INNER_BYTES = 8
ANCHOR_BYTES = 15
RANGES = 64
_EMPTY = "----"

#: So many edited texts are held in memory at a time.
EDITED_AT_ONCE = 256

_RANGE_STARTS = np.arange(RANGES, dtype=np.uint64) << np.uint64(58)

# Documents are put in order in so many blocks at most, of at least so many rows each.
MOST_BLOCKS = 4096
BLOCK_ROWS = 4096


def anchors(run: words.TextRun) -> list[tuple[np.ndarray, np.ndarray]]:
    """(byte positions, hashes) of the anchors of each text.

    A text shorter than an anchor is one anchor itself; an empty text has none.
    """
    data, offsets = run
    chosen, hashes = np.empty(0, np.int64), np.empty(0, np.uint64)
    if len(data) >= ANCHOR_BYTES:
        inner = words.mix(np.ndarray(len(data) - INNER_BYTES + 1, np.uint64, data, strides=(1,)) + np.uint64(1))
        least, width = inner, 1
        while width < INNER_BYTES:  # a run of 15 bytes has 8 inner runs
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        last = ANCHOR_BYTES - INNER_BYTES
        chosen = np.flatnonzero((inner[:-last] == least) | (inner[last:] == least))
        hashes = words.mix(inner[chosen] * np.uint64(3) + inner[chosen + last])
    firsts = np.searchsorted(chosen, offsets[:-1])
    lasts = np.searchsorted(chosen, offsets[1:] - ANCHOR_BYTES, "right")
    found = []
    for start, end, first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist(), firsts.tolist(), lasts.tolist(), strict=True):
        if 0 < end - start < ANCHOR_BYTES:
            short = hashlib.blake2b(data[start:end].tobytes(), digest_size=8).digest()
            found.append((np.zeros(1, np.int64), np.frombuffer(short, np.uint64)))
        else:
            found.append((chosen[first:last] - start, hashes[first:last]))
    return found


def fingerprints(texts: pa.Array) -> list[str]:
    """Four hexadecimal digits for each range of hashes, or dashes where it has no anchor."""
    found = []
    for run in words.text_runs(texts):
        for _, hashes in anchors(run):
            hashes = np.sort(hashes)
            firsts = np.append(np.searchsorted(hashes, _RANGE_STARTS), len(hashes))
            filled = firsts[1:] > firsts[:-1]
            digits = np.zeros(RANGES, ">u2")
            digits[filled] = (hashes[firsts[:-1][filled]] >> np.uint64(32)) & np.uint64(0xFFFF)
            code = digits.tobytes().hex()
            found.append(code if filled.all() else "".join(code[4 * i : 4 * i + 4] if f else _EMPTY for i, f in enumerate(filled.tolist())))
    return found


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """The share of equal ranges among those that either fingerprint fills; 1 for two empty ones."""
    a, b = (np.array(x, dtype=f"S{4 * RANGES}").view("S4").reshape(-1, RANGES) for x in (left, right))
    either = (a != _EMPTY.encode()) | (b != _EMPTY.encode())
    return np.where(either.any(axis=1), ((a == b) & either).sum(axis=1) / np.maximum(either.sum(axis=1), 1), 1.0)


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array(fingerprints(texts), pa.string())


@F.arrow_udf(T.DoubleType())
def fingerprint_likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(likeness(left.to_pylist(), right.to_pylist()))


_EDITED = T.StructType([T.StructField("edited_sha256", T.StringType()), T.StructField("edited_fingerprint", T.StringType())])


@F.arrow_udf(_EDITED)
def _edited(texts: pa.Array, following: pa.Array) -> pa.Array:
    """Digest and fingerprint of each text with its second half replaced by the start of another."""
    digests, prints = [], []
    for start in range(0, len(texts), EDITED_AT_ONCE):
        edited = []
        for text, other in zip(texts.slice(start, EDITED_AT_ONCE).to_pylist(), following.slice(start, EDITED_AT_ONCE).to_pylist(), strict=True):
            half = len(text) // 2
            edited.append(text[: len(text) - half] + other[:half])
        digests += [hashlib.sha256(t.encode()).hexdigest() for t in edited]
        prints += fingerprints(pa.array(edited, pa.large_string()))
    return pa.StructArray.from_arrays([pa.array(digests, pa.string()), pa.array(prints, pa.string())], ["edited_sha256", "edited_fingerprint"])


def with_following(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next larger ``doc_id``; after the last comes the first.

    The ids are cut into blocks at their quantiles. Each block is put in order by itself,
    together with a copy of the row that follows it. Rows without an id come first, rows
    that repeat an id are ordered by their other columns.
    """
    count = rows.count()
    blocks = min(MOST_BLOCKS, count // BLOCK_ROWS + 1)
    cuts = np.array(rows.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.1 / blocks) if blocks > 1 else [])

    @F.arrow_udf(T.LongType())
    def block_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False), "right"))

    keyed = rows.withColumn("block", block_of("doc_id"))
    starts = keyed.groupBy("block").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("start")).orderBy("block").collect()
    before = [(r.start["doc_id"], starts[i - 1].block) for i, r in enumerate(starts)]
    before = rows.sparkSession.createDataFrame(before, "start bigint, before bigint")
    copies = (
        keyed.join(F.broadcast(before), F.col("doc_id").eqNullSafe(F.col("start")))
        .select(*rows.columns, F.col("before").alias("block"), F.lit(True).alias("copy"))
    )
    order = Window.partitionBy("block").orderBy("copy", "doc_id", *[c for c in rows.columns if c != "doc_id"])
    return (
        keyed.withColumn("copy", F.lit(False))
        .unionByName(copies)
        .select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
        .where("NOT copy")
        .drop("block", "copy")
    )


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every row of ``docs`` (doc_id, text), and measure how edits change it.

    Returns (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next). The edited text has the last half of the characters, rounded down, replaced
    by as many from the start of the document that follows in the order of ids.
    ``near_edited`` and ``near_next`` compare a document's fingerprint with that of its
    edited text and of the next document. A null text is an empty one; two empty texts are
    alike. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("fingerprint", fingerprint("text"))
    edited = with_following(texts, ["text", "fingerprint"]).select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), "fingerprint", "next_fingerprint", _edited("text", "next_text").alias("e")
    )
    return edited.select(
        "doc_id", "n_chars", "e.edited_sha256", "fingerprint", "e.edited_fingerprint",
        fingerprint_likeness("fingerprint", "e.edited_fingerprint").alias("near_edited"),
        fingerprint_likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
