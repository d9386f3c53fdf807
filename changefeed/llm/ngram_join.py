"""Similarity join of documents on the Jaccard index of their word n-gram sets.

Documents meet in tiles. A tile holds a band of set sizes; two sets as similar as asked
for always share one. Within a tile the range of shingle hashes is cut into more segments
than the two sets can have differing shingles, so at least one segment holds the same
shingles in both: only documents with an equal segment are compared. Segments beyond that
number let every document leave out some: those without shingles, and then those that most
documents hold, such as the ones in a common passage. Comparisons first
bound the overlap from above by the bit counts of hashed signatures, and then
intersect the sorted shingle arrays exactly. No pair above the threshold is lost.

Copies never meet as all pairs. Documents with equal sets stand for each other, each
segment links its documents to the smallest one, and only documents which that leaves in
different components are compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed.config import stored, temporary_tables
from changefeed.llm import words
from changefeed.operators.components import connected_components

Store = Callable[[DataFrame, str], DataFrame]

#: Least and most bits of a signature; in between, it has as many as the set has shingles, or up to twice that.
SIGNATURE_BITS = (512, 4096)
#: Tables of ids up to this many rows (some tens of megabytes) are broadcast, larger ones shuffled.
BROADCAST_ROWS = 1_000_000
_BAND_RATIO = 1.4
#: Spare segments of the smallest sets, and one more for so many segments that may differ.
_LEAST_SPARE, _SPARE = 12, 2
#: The lowest bits of a segment's hash: whether the tile is that of the set's own size, and the tile's band.
_OWN_BITS, _TILE_BITS = 1, 8

_PROFILE = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("n_shingles", "set_a", "set_b")]
    + [T.StructField(name, T.ArrayType(T.LongType())) for name in ("signature", "segments", "spare")]
)


@cache
def _bands(percent: int) -> list[int]:
    """The largest set size of each band.

    Sets in the first band are so small that similar ones are equal. Neighbouring bands
    are wide enough that similar sets lie in the same band or in two adjacent ones.
    """
    last = [1]
    while (2 * last[0] + 1) * (100 - percent) < 100 + percent:
        last[0] += 1
    last[0] -= 1
    while last[-1] < 1 << 40:
        last.append(max(last[-1] * 100 // percent + 1, int(last[-1] * _BAND_RATIO)))
    return last


def _differing(band: int, percent: int) -> int:
    """The most shingles that are in only one of two similar sets of this band."""
    return 2 * _bands(percent)[band] * (100 - percent) // (100 + percent)


def _spare(band: int, percent: int) -> int:
    """How many segments of a tile a set may leave out."""
    return _LEAST_SPARE + _differing(band, percent) // _SPARE


@cache
def _tile(band: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(first hash of each segment but the first, a number for each segment)."""
    count = _differing(band, percent) + 1 + _spare(band, percent)
    edges = [(i << 64) // count for i in range(1, count)]
    return np.array(edges, np.uint64), words.mix(np.arange(count, dtype=np.uint64) + np.uint64(band << 40))


def _segments(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """Hashes of the set's segments in every tile where it can meet a similar set.

    Also, how many more segments the set may leave out of each tile, after the first tile's band.

    Two similar sets share more segments than there are spare ones. As long as each leaves out
    no more than the spare ones, and all do so in the same order, the last shared segment in
    this order stays with both. Segments without shingles come first; ``_shared_segments``
    goes on with common ones. The lowest bits of a hash hold the tile's band and whether it is
    that of the set's own size.
    """
    size, bands = len(shingles), _bands(percent)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(shingles, out=sums[1:])
    own = int(np.searchsorted(bands, size))
    found, left = [shingles[:0]], [max(own, 1)]
    for band in range(left[0], len(bands)):
        if band > own and size * 100 < percent * (bands[band - 1] + 1):
            break
        edges, numbers = _tile(band, percent)
        cuts = np.concatenate(([0], np.searchsorted(shingles, edges), [size]))
        hashes = words.mix((sums[cuts[1:]] - sums[cuts[:-1]]) * np.uint64(3) + numbers)
        empty = np.flatnonzero(cuts[1:] == cuts[:-1])[: _spare(band, percent)]
        left.append(_spare(band, percent) - len(empty))
        hashes = np.delete(hashes, empty) >> np.uint64(_TILE_BITS) << np.uint64(_TILE_BITS)
        found.append(hashes | np.uint64(band << _OWN_BITS | (band == own)))
    return np.concatenate(found), left


def _signature(shingles: np.ndarray) -> np.ndarray:
    """A bit for each value of a hash: whether an odd number of shingles has it.

    Two signatures differ in no more bits than their sets have differing shingles.
    """
    least, most = SIGNATURE_BITS
    bits = min(most, max(least, 1 << (len(shingles) - 1).bit_length()))
    odd = np.bincount((shingles & np.uint64(bits - 1)).view(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _profiles(length: int, percent: int):
    @F.arrow_udf(_PROFILE)
    def profiles(texts: pa.Array) -> pa.Array:
        sizes, sums, signatures, segments, spare = [], [], [], [], []
        for shingles in words.shingle_sets(texts, words.SPACED, length):
            sizes.append(len(shingles))
            sums.append((shingles.sum(dtype=np.uint64), words.mix(shingles).sum(dtype=np.uint64)))
            signatures.append(_signature(shingles))
            found, left = _segments(shingles, percent) if len(shingles) else (shingles, [])
            segments.append(found)
            spare.append(np.array(left, np.int64))
        sums = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]), *map(words.long_lists, (signatures, segments, spare))],
            ["n_shingles", "set_a", "set_b", "signature", "segments", "spare"],
        )

    return profiles


def _shingle_arrays(length: int):
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def arrays(texts: pa.Array) -> pa.Array:
        return words.long_lists(list(words.shingle_sets(texts, words.SPACED, length)))

    return arrays


@F.arrow_udf(T.LongType())
def _shared(left: pa.Array, right: pa.Array) -> pa.Array:
    """Sizes of the intersections of sorted arrays."""

    def rows(column):
        flat, offsets = column.values.to_numpy(), column.offsets.to_numpy()
        return (flat[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True))

    return pa.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(rows(left), rows(right), strict=True)], pa.int64())


def _similar(shared: Column, sizes: Column, percent: int) -> Column:
    """Whether sets of these summed sizes reach the Jaccard index with this many shared shingles."""
    return shared * (100 + percent) >= sizes * percent


def _folded(signature: str, other: str) -> Column:
    """The signature with half its bits where the other one is shorter: sizes of similar sets are that close."""
    half = F.expr(f"size({signature}) div 2")
    halves = F.zip_with(F.slice(signature, 1, half), F.slice(signature, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(signature) > F.size(other), halves).otherwise(F.col(signature))


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and signatures of sets a and b leave room for enough shared shingles."""
    a, b = _folded("a.signature", "b.signature"), _folded("b.signature", "a.signature")
    differing = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    sizes = F.col("a.n_shingles") + F.col("b.n_shingles")
    # Signatures too different in length to be compared give null and rule nothing out.
    by_bits = F.coalesce(_similar((sizes - differing) / 2, sizes, percent), F.lit(True))
    return _similar(F.least("a.n_shingles", "b.n_shingles"), sizes, percent) & by_bits


def _small(ids: DataFrame, store: Store) -> DataFrame:
    """The rows of ``ids``, to be broadcast if they are few enough."""
    ids = store(ids, "ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _links(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int, store: Store) -> DataFrame:
    """The pairs (a_id, b_id) whose sets share enough shingles, counted exactly."""

    def side(name: str) -> DataFrame:
        ids = _small(pairs.select(F.col(f"{name}_id").alias("doc_id")).distinct(), store)
        return texts.join(ids, "doc_id", "left_semi").select(F.col("doc_id").alias(f"{name}_id"), _shingle_arrays(shingle_words)("text").alias(name))

    return (
        pairs.join(side("a"), "a_id").join(side("b"), "b_id")
        .where(_similar(_shared("a", "b"), F.size("a") + F.size("b"), percent))
        .select("a_id", "b_id").distinct()
    )


def _shared_segments(sets: DataFrame) -> DataFrame:
    """Rows (doc_id, segment, first): segments that several documents have, with the smallest of these.

    Of each tile, a document leaves out the spare segments that most documents have, in one
    order for all. Two similar documents share more segments than that, so the last of them
    in this order stays with both.
    """
    same_segment = Window.partitionBy("segment")
    held = (
        sets.select("doc_id", F.explode("segments").alias("hash"))
        .selectExpr("doc_id", f"shiftright(hash, {_OWN_BITS}) AS segment", "hash & 1 AS own")
        .select("doc_id", "segment", F.count("*").over(same_segment).alias("documents"), F.max("own").over(same_segment).alias("own"))
        # Documents that are all smaller than the tile's sizes meet in a tile of their own.
        .where("documents > 1 AND own = 1")
    )
    band = F.col("segment").bitwiseAND(F.lit((1 << _TILE_BITS - _OWN_BITS) - 1)).cast("int")
    common_first = Window.partitionBy("doc_id", "band").orderBy(F.desc("documents"), "segment")
    # An id with several texts leaves out nothing.
    spare = sets.groupBy("doc_id").agg(F.when(F.count("*") == 1, F.first("spare")).alias("spare"))
    allowed = F.get("spare", (F.col("band") - F.col("spare")[0] + 1).cast("int"))
    kept = (
        held.join(spare, "doc_id")
        .withColumn("band", band).withColumn("place", F.row_number().over(common_first))
        .where(F.col("place") > F.coalesce(allowed, F.lit(0)))
    )
    return (
        kept.select("doc_id", "segment", F.min("doc_id").over(same_segment).alias("first"), F.max("doc_id").over(same_segment).alias("last"))
        .where("first < last").drop("last")
    )


def _components(texts: DataFrame, shingle_words: int, percent: int, store: Store) -> DataFrame:
    """The rows of ``similar_documents``."""
    profiles = store(texts.select("doc_id", _profiles(shingle_words, percent)("text").alias("p")).select("doc_id", "p.*"), "profiles")

    # The smallest document of each distinct set stands for all that have the set.
    identity = ["n_shingles", "set_a", "set_b"]
    filled = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    leaders = store(filled.groupBy(*identity).agg(F.min("doc_id").alias("leader")), "leaders")
    copies = filled.select("doc_id", *identity).join(leaders, identity).where("doc_id <> leader").select("doc_id", *identity)
    distinct_sets = filled.join(_small(copies, store), ["doc_id", *identity], "left_anti")

    shared = store(_shared_segments(distinct_sets), "shared-segments")
    signatures = distinct_sets.select("doc_id", "n_shingles", "signature")

    # Compare every document with the smallest one of each of its segments.
    to_first = shared.where("doc_id > first").select(F.col("first").alias("a_id"), F.col("doc_id").alias("b_id")).distinct()
    to_first = store(
        to_first.join(signatures.select(F.col("doc_id").alias("a_id"), F.struct("n_shingles", "signature").alias("a")), "a_id")
        .join(signatures.select(F.col("doc_id").alias("b_id"), F.struct("n_shingles", "signature").alias("b")), "b_id")
        .where(_may_be_similar(percent))
        .select("a_id", "b_id"),
        "pairs",
    )
    links = store(_links(to_first, texts, shingle_words, percent, store), "links")
    components = connected_components(links, "a_id", "b_id", store)

    # Where a segment's documents are still in several components, compare across those.
    placed = (
        shared.select("segment", "doc_id")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("segment", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    )
    mixed = placed.groupBy("segment").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("documents"))
    apart = placed.join(mixed.where("low < high AND documents > 2").select("segment"), "segment").join(signatures, "doc_id")
    apart = store(apart, "apart")
    across = (
        apart.alias("a")
        .join(apart.alias("b"), (F.col("a.segment") == F.col("b.segment")) & F.expr("a.component < b.component") & _may_be_similar(percent))
        .select(F.col("a.doc_id").alias("a_id"), F.col("b.doc_id").alias("b_id"))
        .distinct()
        .join(to_first, ["a_id", "b_id"], "left_anti")
    )
    links = links.unionByName(_links(store(across, "pairs"), texts, shingle_words, percent, store))
    components = connected_components(links, "a_id", "b_id", store)

    groups = leaders.join(components, F.col("leader") == F.col("node"), "left").select(*identity, F.coalesce("component", "leader").alias("component_id"))
    return profiles.join(groups, identity, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one for each row of ``docs`` (doc_id, text).

    Words are lower-cased (A to Z) and end at ASCII white space; a document's set holds its
    distinct runs of ``shingle_words`` words, or all words as one if it has fewer. Two
    documents are linked when their sets have a Jaccard index of ``percent`` / 100 or more.
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself included.

    Null and empty texts have no shingles and no links. A row without an id keeps a null
    ``component_id`` and links nothing. Rows that repeat an id count as one document.
    Other columns are ignored.
    """
    with temporary_tables(docs.sparkSession) as store:
        return stored(_components(docs.select("doc_id", "text"), shingle_words, percent, store), "similar-documents")
