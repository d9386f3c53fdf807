"""Passages that texts share, located by the positions of their common anchors.

Anchors are the closed syncmers of ``fingerprints``. Whether a run of bytes is one depends on
its own bytes alone, and in any text they overlap; so a shared passage shows as a row of
overlapping anchors in both texts, however long the texts around it are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed.config import stored
from changefeed.llm import words
from changefeed.llm.fingerprints import ANCHOR_BYTES, anchors
from changefeed.llm.membership import may_be_present, membership_map
from changefeed.operators.skew import spread_join

LEAST_CHARACTERS = 200


def _anchor_table(texts: DataFrame, present: np.ndarray | None = None) -> DataFrame:
    """The other columns of ``texts`` with (anchor, start, end), in characters, for each anchor of ``text``."""
    others = [f for f in texts.schema.fields if f.name != "text"]
    schema = T.StructType([*others, *[T.StructField(name, T.LongType()) for name in ("anchor", "start", "end")]])
    shared = None if present is None else texts.sparkSession.sparkContext.broadcast(present)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for run in words.text_runs(batch["text"]):
                # Characters that start before each byte, and bytes inside a character.
                inside = np.append((run.data & 0xC0) == 0x80, False)
                before = np.concatenate(([0], np.cumsum(~inside[:-1])))
                found = anchors(run)
                rows = np.repeat(np.arange(len(found)), [len(places) for places, _ in found])
                places = np.concatenate([p for p, _ in found]) + run.offsets[rows]
                hashes = np.concatenate([h for _, h in found])
                # A text shorter than an anchor shares no passage.
                kept = places + ANCHOR_BYTES <= run.offsets[rows + 1]
                if shared is not None:
                    kept &= may_be_present(shared.value, hashes)
                rows, places, hashes = rows[kept], places[kept], hashes[kept]
                ends = places + ANCHOR_BYTES
                first = before[run.offsets[rows]]
                columns = [batch[f.name].take(pa.array(rows + row)) for f in others]
                columns += [pa.array(x) for x in (hashes.view(np.int64), before[places] - first, before[ends] - inside[ends] - first)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                row += len(found)

    return texts.mapInArrow(find, schema)


def shared_passages(texts: DataFrame, docs: DataFrame, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """Passages of ``docs`` that also stand in ``texts``, both of (doc_id, text).

    Returns (text_id, text_start, doc_id, start, end) for each passage of at least so many
    characters: ``start`` to ``end`` in the document, from 0, and where the passage's first
    anchor first stands in the text. Up to seven bytes at either end of what is equal may be
    missing. A text that repeats a string of 15 bytes may be quoted on from any of its places.

    ``texts`` is a set to look for, such as leaked or licensed works: every document that
    quotes one is reported, also the text itself if it is among ``docs``. Repeated rows are
    reported once for each. Null and empty texts share nothing; other columns are ignored.
    """
    wanted = texts.select(F.monotonically_increasing_id().alias("text_row"), F.col("doc_id").alias("text_id"), "text")
    wanted = _anchor_table(wanted).groupBy("text_row", "text_id", "anchor").agg(F.min("start").alias("text_start"))
    wanted = stored(wanted, "anchors-wanted")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = stored(_anchor_table(rows, membership_map(wanted, "anchor")), "anchors-found")

    pair = Window.partitionBy("text_row", "row").orderBy("start", "end")
    so_far = pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = F.when(F.col("start") <= F.lag("end").over(pair), 0).otherwise(1)
    return (
        spread_join(found, wanted, "anchor", "inner")
        .withColumn("opens", opens)
        .withColumn("passage", F.sum("opens").over(so_far))
        .groupBy("text_row", "text_id", "row", "doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("text_start", "start").alias("text_start"))
        .where(F.col("end") - F.col("start") >= least_characters)
        .select("text_id", "text_start", "doc_id", "start", "end")
    )
