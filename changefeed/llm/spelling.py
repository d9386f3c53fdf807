"""Spelling variants: rare words that lie one edit away from a far more frequent word.

Each word has a vector of letter counts. The vectors are arranged as a trie: its levels
stand for the letters, and a branch for a count. One inserted, deleted or replaced letter
raises at most one count by one and lowers at most one by one, so a word's neighbours are
found by a depth-first search that may go astray by one surplus and one deficit. Only the
words at the leaves reached are compared letter by letter.

The first levels of the trie say which task holds a word. A word is also sent to the other
tasks that its search can lead to, with what is left of its budget. The search is done for
many words at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.config import stored, temporary_tables

#: The first levels of the trie, frequent letters first. All other letters share the levels below by code point.
LETTERS = "enatiorhslud"
LEVELS = 32
#: Words in the largest part of the trie that one task may search; it is divided by more levels beyond that.
PART_WORDS = 30_000
#: A branch that leaves no more comparisons than this is not followed further.
FEW_PAIRS = 4096
#: Letters that are compared at once.
TILE_LETTERS = 1 << 22

_RUN = "[A-Za-zÀ-ÿ]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The counts of the first levels are the digits of a part's number.
_DIGIT = 32

_LEVEL_OF = len(LETTERS) + np.arange(256) % (LEVELS - len(LETTERS))
_LEVEL_OF[[ord(letter) for letter in LETTERS]] = range(len(LETTERS))


def words(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, word): every run of Latin letters in the texts, with A to Z in lower case."""
    lowered = F.translate("text", _CAPITALS, _CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(_RUN), F.lit(0))).alias("word"))


def count_words(found: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """Rows (word, n): the distinct words long and frequent enough, with their number of occurrences."""
    return found.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _part(levels: int) -> Column:
    """The number of the part of the trie that holds a word, when so many levels divide it."""
    counts = [(F.length("word") - F.length(F.translate("word", letter, ""))).cast("long") for letter in LETTERS[:levels]]
    return sum((count * _DIGIT**i for i, count in enumerate(counts)), F.lit(0).cast("long"))


def _levels(counted: DataFrame) -> int:
    """How many levels must divide the trie so that no part has more than ``PART_WORDS`` words."""
    levels = 4
    while levels < len(LETTERS) and (counted.groupBy(_part(levels)).count().agg(F.max("count")).first()[0] or 0) > PART_WORDS:
        levels += 1
    return levels


def _dealt(counted: DataFrame, levels: int) -> DataFrame:
    """Each word in its own part and, as a guest, in those that its search leads to.

    Of two neighbours, the one whose first differing count is smaller looks for the other.
    So a search leaves its part with a surplus, which a deficit at a lower level may follow.
    """
    steps = [0] + [_DIGIT**i for i in range(levels)] + [_DIGIT**i - _DIGIT**j for i in range(levels) for j in range(i + 1, levels)]
    return counted.select("word", "n", _part(levels).alias("own"), F.explode(F.array(*[F.lit(s).cast("long") for s in steps])).alias("step")).select(
        (F.col("own") + F.col("step")).alias("part"), "word", "n", (F.col("step") != 0).alias("guest")
    )


class _Words:
    """Words as arrays of letters and of letter counts."""

    def __init__(self, words: pa.Array):
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        self.lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = letters
        cells = np.repeat(np.arange(len(words)) * LEVELS, self.lengths) + _LEVEL_OF[letters % 256]
        self.counts = np.bincount(cells, minlength=len(words) * LEVELS).astype(np.int32).reshape(-1, LEVELS)

    def spelled(self, which: np.ndarray, length: int) -> np.ndarray:
        """Letters by place and word, for words of one length."""
        return self.letters[np.arange(length)[:, None] + self.starts[which]]


def _one_edit(words: _Words, seekers: np.ndarray, leaves: np.ndarray, length: int, inserted: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a seeker and a leaf word, of this length, that is the seeker with one letter replaced or inserted."""
    leaf_step = max(1, TILE_LETTERS // length)
    for i in range(0, len(leaves), leaf_step):
        some = leaves[i : i + leaf_step]
        long = words.spelled(some, length)[:, None, :]
        step = max(1, TILE_LETTERS // (length * len(some)))
        for j in range(0, len(seekers), step):
            short = words.spelled(seekers[j : j + step], length - inserted)[:, :, None]
            if inserted:
                # After the first difference, the rest must agree one place further on.
                apart = np.logical_or.accumulate(long[:-1] != short, axis=0)
                near = ~(apart & (long[1:] != short)).any(0)
            else:
                near = (long != short).sum(0, dtype=np.int32) == 1
            a, b = np.nonzero(near)
            yield seekers[j + a], some[b]


def _search(words: _Words, seekers: np.ndarray, leaves: np.ndarray, length: int, inserted: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Depth-first search of many seekers at once in the trie of the ``leaves``, which are sorted by their counts.

    A seeker has spent nothing (0), a surplus (1), or a surplus and its deficit (2). An
    inserted letter leaves no deficit to spend.
    """
    branches = [(0, leaves, seekers, np.zeros(len(seekers), np.int8))]
    while branches:
        level, leaves, seekers, spent = branches.pop()
        if level == LEVELS or len(leaves) * len(seekers) <= FEW_PAIRS:
            yield from _one_edit(words, seekers, leaves, length, inserted)
            continue
        counts, sought = words.counts[leaves, level], words.counts[seekers, level]
        cuts = np.flatnonzero(counts[1:] != counts[:-1]) + 1
        for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(leaves)], strict=True):
            surplus = counts[first] - sought
            open_to = (surplus == 0) | ((surplus == 1) & (spent == 0)) | ((surplus == -1) & (spent == 1))
            chosen = np.flatnonzero(open_to)
            if len(chosen):
                now = spent[chosen] + (surplus[chosen] != 0) * np.int8(1 + inserted)
                branches.append((level + 1, leaves[first:last], seekers[chosen], now))


def _looked_for(words: _Words, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether word a looks for word b of the same length: each pair has to count once."""
    differing = words.counts[b] - words.counts[a]
    first = differing[np.arange(len(a)), (differing != 0).argmax(1)]
    return (first > 0) | ((first == 0) & (a < b))


def _neighbours(part: pa.Table) -> pa.Table:
    """Rows (word, n_near, near): for the words of one part, the neighbours found here and the first of them."""
    part = part.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    at_home = ~part["guest"].to_numpy()
    words = _Words(part["word"].combine_chunks())
    home = np.flatnonzero(at_home)
    home = home[np.lexsort((*words.counts[home].T[::-1], words.lengths[home]))]
    pairs = [(home[:0], home[:0])]
    for length in np.unique(words.lengths[home]).tolist():
        leaves = home[words.lengths[home] == length]
        for inserted in (0, 1):
            for a, b in _search(words, np.flatnonzero(words.lengths == length - inserted), leaves, length, inserted):
                if not inserted:
                    counted = _looked_for(words, a, b)
                    a, b = a[counted], b[counted]
                pairs.append((a, b))
    a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
    a, b = np.concatenate((a, b)), np.concatenate((b, a))
    order = np.lexsort((b, a))
    found, first, near = np.unique(a[order], return_index=True, return_counts=True)
    best = part.take(b[order][first])
    near_word = pa.StructArray.from_arrays([pc.negate(best["n"]).combine_chunks(), best["word"].combine_chunks()], ["less", "word"])
    return pa.table({"word": part["word"].take(found), "n_near": near, "near": near_word})


def _roots(forms: DataFrame, store) -> DataFrame:
    """Rows (word, root) for words with a form: the last of word, form, form's form and so on.

    Each step multiplies the number of occurrences, so there are few.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not roots.where("moved").limit(1).count():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(found: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n), one for each distinct word of ``found`` (word).

    Words count that have ``least_letters`` code points and ``least_count`` occurrences, n.
    ``n_near`` is the number of words one inserted, deleted or replaced code point away.
    ``form`` is the one of them with the largest n (of equal ones the first in code-point
    order), if it occurs ``times`` as often as the word or more; else null. ``root`` is
    where following the forms ends, the word itself if it has none. Null words are left out.
    """
    with temporary_tables(found.sparkSession) as store:
        counted = store(count_words(found, least_letters, least_count), "words")
        near = (
            _dealt(counted, _levels(counted)).groupBy("part")
            .applyInArrow(_neighbours, "word string, n_near bigint, near struct<less: bigint, word: string>")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
        )
        is_form = -F.col("near.less") >= times * F.col("n")
        variants = store(
            counted.join(near, "word", "left").select(
                "word", F.when(is_form, F.col("near.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                F.when(is_form, -F.col("near.less")).alias("form_n"),
            ),
            "variants",
        )
        roots = _roots(variants.where("form IS NOT NULL"), store)
        return stored(
            variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"),
            "spelling-variants",
        )
