"""Words of whole text columns as 64-bit hashes, computed for many texts at once.

The functions work on the UTF-8 bytes of an Arrow string column. Every character that
separates words is a single byte, so byte classes give the same words as characters do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in runs of about this many bytes, which keeps temporary arrays small.
RUN_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_ALL = np.arange(256)
# Words end at ASCII white space only.
SPACED = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
# Words hold digits, lower-case letters and every non-ASCII character.
ALPHANUMERIC = ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80)

_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    """``base`` to the powers 0 to 2**bits, modulo 2**64."""
    factors = np.full((1 << bits) + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class TextRun(NamedTuple):
    """Some consecutive texts of a column: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class WordRun(NamedTuple):
    """Words of some consecutive texts: those of text i are ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_runs(column: pa.Array) -> Iterator[TextRun]:
    """The column's texts in runs of bytes; a null text is an empty one."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        last = min(last, len(column))
        yield TextRun(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def word_runs(column: pa.Array, in_word: np.ndarray) -> Iterator[WordRun]:
    """Where the words of each text start and end, after lower-casing A to Z."""
    for data, offsets in text_runs(column):
        data = _LOWER[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = in_word[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
        ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
        yield WordRun(data, starts, ends, np.searchsorted(starts, offsets))


def word_hashes(run: WordRun) -> np.ndarray:
    """A 64-bit hash of each word of a run; equal words have equal hashes everywhere."""
    if not len(run.starts):
        return np.empty(0, np.uint64)
    bits = max(20, int(len(run.data)).bit_length())
    sums = np.zeros(len(run.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[run.data] * _powers(_BASE, bits)[: len(run.data)], out=sums[1:])
    return mix((sums[run.ends] - sums[run.starts]) * _powers(pow(_BASE, -1, 1 << 64), bits)[run.starts])


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words."""
    count = max(0, len(words) - length + 1)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + words[i : i + count]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.append(values[:-1] != values[1:], True)] if len(values) else values


def shingle_sets(column: pa.Array, in_word: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``length`` words.

    A text with fewer words gives one hash of all of them; a text without words none.
    """
    for run in word_runs(column, in_word):
        words = word_hashes(run)
        shingles = sequence_hashes(words, length)
        for first, last in zip(run.bounds[:-1].tolist(), run.bounds[1:].tolist(), strict=True):
            if last - first >= length:
                yield distinct(shingles[first : last - length + 1])
            else:
                yield sequence_hashes(words[first:last], last - first) if last > first else shingles[:0]


def long_lists(lists: list[np.ndarray]) -> pa.Array:
    """One list of 64-bit integers per row, from arrays of 64-bit values."""
    offsets = np.zeros(len(lists) + 1, np.int32)
    np.cumsum([len(x) for x in lists], out=offsets[1:])
    flat = np.concatenate(lists).view(np.int64) if lists else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(offsets, flat)
