"""Boilerplate lines found by a tree of line templates.

Lines fall into the leaves of a tree of fixed depth: by their number of tokens, then by
each of their leading tokens, where tokens with digits count as equal. Within a leaf, a
token that recurs at its place across documents is fixed and any other is a variable
field. Lines that agree in all fixed tokens share a template. A template found in enough
documents and made mostly of fixed tokens is boilerplate, and so is any line that recurs
exactly in as many. The other lines of a leaf have no say in this.

Longer passages are boilerplate as soon as two documents share them. Near copies of a
document count as one with it: what recurs only among them is their text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefeed.config import stored, temporary_tables
from changefeed.operators.components import connected_components
from changefeed.operators.presence import split_by_presence

Store = Callable[[DataFrame, str], DataFrame]

#: How many leading tokens lead to a leaf.
LEADING_TOKENS = 4
#: A template, or a line as it stands, recurs in at least so many documents.
LEAST_DOCUMENTS = 5
#: So many of a line's tokens without digits must be template tokens, and half of all tokens.
TEMPLATE_SHARE = 0.8
#: A run of lines with more words than this is boilerplate from two documents on.
PASSAGE_WORDS = 50
#: Up to so many boilerplate lines (some tens of megabytes) are broadcast to the texts that hold them.
BROADCAST_LINES = 1_000_000
#: Near copies share this percentage of their runs of so many words.
COPY_PERCENT = 80
SHINGLE_WORDS = 5


FIELD = "<*>"


def _general(token: Column) -> Column:
    """A token with digits is a variable field wherever it stands."""
    return F.when(token.rlike("[0-9]"), F.lit(FIELD)).otherwise(token)


def _passages(lines: DataFrame) -> DataFrame:
    """Rows (text_hash, passage, line_nos): the shortest runs of lines with over ``PASSAGE_WORDS`` words.

    There is one from each line on and one up to each line, so that those of a longer run
    cover all its lines.
    """
    document = Window.partitionBy("text_hash")
    onwards = document.orderBy("before").rangeBetween(0, PASSAGE_WORDS)
    backwards = document.orderBy("upto").rangeBetween(-PASSAGE_WORDS, 0)
    upto = F.sum("words").over(document.orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0))
    placed = lines.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("words"))
    line = F.struct("line_no", "line_hash", "words")
    return (
        placed.select("text_hash", F.collect_list(line).over(onwards).alias("onwards"), F.collect_list(line).over(backwards).alias("backwards"))
        .select("text_hash", F.explode(F.array_distinct(F.array("onwards", "backwards"))).alias("run"))
        .where(F.aggregate("run.words", F.lit(0), lambda a, b: a + b) > PASSAGE_WORDS)
        .select("text_hash", F.xxhash64("run.line_hash").alias("passage"), F.col("run.line_no").alias("line_nos"))
    )


def _shingles(words: str) -> Column:
    """Hashes of the distinct runs of ``SHINGLE_WORDS`` words, or of all words if there are fewer."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS))))


def _near_copies(pairs: DataFrame, texts: DataFrame, store: Store) -> DataFrame:
    """Rows (text_hash, copies_of) for the texts of ``pairs`` (a, b) that are near copies of others.

    ``copies_of`` is the same for all texts that are linked by a Jaccard index of at least
    ``COPY_PERCENT`` / 100, directly or through others.
    """
    words = F.filter(F.split(F.lower("text"), r"[ \t-\r]+"), lambda word: word != "")
    ids = store(pairs.select(F.explode(F.array("a", "b")).alias("text_hash")).distinct(), "ids")
    sets = store(
        texts.join(ids, "text_hash", "left_semi").groupBy("text_hash").agg(F.first("text").alias("text"))
        .select("text_hash", words.alias("words")).select("text_hash", _shingles("words").alias("shingles"))
        .select("text_hash", F.size("shingles").alias("size"), "shingles"),
        "shingles",
    )

    def side(name: str, column: str) -> DataFrame:
        return sets.select(F.col("text_hash").alias(name), F.col(column).alias(f"{name}_{column}"))

    # Sizes alone rule out most pairs, so that few sets are shuffled.
    least, most = F.least("a_size", "b_size"), F.greatest("a_size", "b_size")
    pairs = store(pairs.join(side("a", "size"), "a").join(side("b", "size"), "b").where(least * 100 >= most * COPY_PERCENT), "pairs")
    links = (
        pairs.join(side("a", "shingles"), "a").join(side("b", "shingles").join(pairs.select("b"), "b", "left_semi"), "b")
        .where(F.size(F.array_intersect("a_shingles", "b_shingles")) * (100 + COPY_PERCENT) >= (F.col("a_size") + F.col("b_size")) * COPY_PERCENT)
    )
    return connected_components(store(links.select("a", "b"), "copies"), "a", "b", store).toDF("text_hash", "copies_of")


def _with_group(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """``rows`` with ``document``, which near copies have in common."""
    return rows.join(copies, "text_hash", "left").withColumn("document", F.coalesce("copies_of", "text_hash")).drop("copies_of")


def _templates(lines: DataFrame, counted: DataFrame, store: Store) -> DataFrame:
    """Rows (leaf, line_hash) for the lines that recur in ``LEAST_DOCUMENTS`` or belong to a template.

    ``lines`` has the text of each line, ``counted`` one row (leaf, line_hash, document) for
    each document that holds it, however often it does.
    """
    leaves = store(
        counted.groupBy("leaf").agg(F.count("*").alias("lines"), F.min("document").alias("low"), F.max("document").alias("high"))
        .where((F.col("lines") >= LEAST_DOCUMENTS) & (F.col("low") < F.col("high"))).select("leaf"),
        "template-leaves",
    )
    # Equal lines then stand for each other.
    spread = [F.count("*").alias("documents"), F.min("document").alias("low"), F.max("document").alias("high")]
    distinct = store(
        counted.join(leaves, "leaf", "left_semi").groupBy("leaf", "line_hash").agg(*spread)
        .join(lines.join(leaves, "leaf", "left_semi").groupBy("leaf", "line_hash").agg(F.first("line").alias("line")), ["leaf", "line_hash"]),
        "template-lines",
    )
    tokens = distinct.select("leaf", "line_hash", "documents", "low", "high", F.posexplode(F.split("line", " ")).alias("place", "token")).withColumn(
        "token", _general(F.col("token"))
    )
    recurring = (
        tokens.where(F.col("token") != FIELD).groupBy("leaf", "place", "token").agg(F.sum("documents").alias("documents"))
        .where(F.col("documents") >= LEAST_DOCUMENTS).select("leaf", "place", "token", F.lit(1).alias("fixed"))
    )
    # A template is known by its fixed tokens and their places.
    template = F.bit_xor(F.when(F.col("fixed") == 1, F.xxhash64("place", "token")))
    filled = (
        tokens.join(recurring, ["leaf", "place", "token"], "left")
        .groupBy("leaf", "line_hash", "documents", "low", "high")
        .agg(F.count("*").alias("tokens"), F.count_if(F.col("token") == FIELD).alias("fields"), F.count("fixed").alias("fixed"), template.alias("template"))
        .where((F.col("fixed") >= TEMPLATE_SHARE * (F.col("tokens") - F.col("fields"))) & (2 * F.col("fixed") >= F.col("tokens")))
    )
    common = (
        filled.groupBy("leaf", "template").agg(F.sum("documents").alias("documents"), F.min("low").alias("low"), F.max("high").alias("high"))
        .where((F.col("documents") >= LEAST_DOCUMENTS) & (F.col("low") < F.col("high")))
    )
    templates = filled.join(common, ["leaf", "template"], "left_semi").select("leaf", "line_hash")
    return templates.unionByName(distinct.where(F.col("documents") >= LEAST_DOCUMENTS).select("leaf", "line_hash"))


def recurring_lines(docs: DataFrame, store: Store) -> DataFrame:
    """Rows (text_hash, line_nos), one for each text with boilerplate lines.

    Lines are numbered from 0. Blank lines and the lines of rows without an id or text are
    never boilerplate.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.xxhash64("text").alias("text_hash"), "text")
    lines = (
        texts.select("text_hash", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", F.trim("line"))
        .where("line != ''")
        .withColumn("tokens", F.split("line", " "))
        .select(
            "text_hash", "line_no", F.size("tokens").alias("words"), F.xxhash64("line").alias("line_hash"), "line",
            F.xxhash64(F.size("tokens"), *[_general(F.get("tokens", F.lit(i))) for i in range(LEADING_TOKENS)]).alias("leaf"),
        )
    )
    # Rows with equal texts count as one document.
    keys = store(lines.groupBy("text_hash", "line_no").agg(*[F.first(name).alias(name) for name in ("words", "line_hash", "leaf")]), "lines")

    passages = store(_passages(keys), "passages")
    spread = passages.groupBy("passage").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high"))
    first = store(spread.where("low < high").select("passage", "low"), "recurring-passages")
    possible, _ = split_by_presence(passages, F.col("passage"), first.select("passage"))
    shared = store(possible.join(first, "passage"), "shared-passages")
    pairs = store(shared.where("low < text_hash").select(F.col("low").alias("a"), F.col("text_hash").alias("b")).distinct(), "pairs")
    copies = store(_near_copies(pairs, texts, store), "near-copies")

    held = _with_group(shared, copies)
    apart = held.groupBy("passage").agg(F.min("document").alias("low"), F.max("document").alias("high")).where("low < high").select("passage")
    in_passages = shared.join(apart, "passage", "left_semi").select("text_hash", F.explode("line_nos").alias("line_no"))

    counted = _with_group(keys.select("text_hash", "leaf", "line_hash"), copies).select("leaf", "line_hash", "document").distinct()
    templates = store(_templates(lines, counted, store), "templates")
    possible, _ = split_by_presence(keys, F.xxhash64("leaf", "line_hash"), templates.select(F.xxhash64("leaf", "line_hash")))
    in_templates = possible.join(templates, ["leaf", "line_hash"], "left_semi").select("text_hash", "line_no")
    return in_passages.unionByName(in_templates).groupBy("text_hash").agg(F.collect_set("line_no").alias("line_nos"))


def _with_marks(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``docs`` with the column ``_boilerplate`` of ``marks``, null for texts without boilerplate.

    Marks are far smaller than the texts, so they are brought to these while there are few
    enough. Beyond that, texts that may be marked are shuffled, the others stay.
    """
    marked = F.col("_boilerplate.text_hash")
    text_hash = F.when(F.col("doc_id").isNotNull(), F.xxhash64("text"))
    if (marks.agg(F.sum(F.size("_boilerplate.line_nos"))).first()[0] or 0) <= BROADCAST_LINES:
        return docs.join(F.broadcast(marks), text_hash == marked, "left")
    possible, plain = split_by_presence(docs, text_hash, marks.select(marked))
    plain = plain.withColumn("_boilerplate", F.lit(None).cast(marks.schema["_boilerplate"].dataType))
    return possible.join(marks, text_hash == marked, "left").unionByName(plain)


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) with boilerplate lines taken out.

    Adds ``dropped_lines``, their number. Near copies count as one document, so what only
    they share stays, and is left to the removal of near duplicates. ``n_chars``, if there
    is such a column, follows the text. Rows without an id, null and empty texts stay as
    they are.
    """
    with temporary_tables(docs.sparkSession) as store:
        marks = stored(recurring_lines(docs, store), "boilerplate").select(F.struct("text_hash", "line_nos").alias("_boilerplate"))
    marked = _with_marks(docs, marks)
    dropped = F.col("_boilerplate.line_nos")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(dropped, i)), "\n")
    cleaned = marked.withColumn("dropped_lines", F.coalesce(F.size(dropped), F.lit(0))).withColumn("text", F.when(dropped.isNull(), F.col("text")).otherwise(kept))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return cleaned.drop("_boilerplate")
