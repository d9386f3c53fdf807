"""The hash by which message producers deal keys to the partitions of a topic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the 32-bit MurmurHash2 and the seed that topic producers use.
_FACTOR = 0x5BD1E995
_SEED = 0x9747B28C
_LOW = 0xFFFFFFFF


def _times(value: Column) -> Column:
    """The low 32 bits of a product; the whole product fits in 64 bits."""
    return (value * F.lit(_FACTOR)).bitwiseAND(F.lit(_LOW))


def _fold(value: Column, bits: int) -> Column:
    # The lambda's variable keeps the value from being computed, and written into the plan, twice.
    return F.transform(F.array(value), lambda x: x.bitwiseXOR(F.shiftrightunsigned(x, bits)))[0]


def _little_endian(digits: Column) -> Column:
    """The number in up to four bytes given as hexadecimal digits, lowest byte first."""
    return F.conv(F.concat(*[F.substring(digits, place, 2) for place in (7, 5, 3, 1)]), 16, 10).cast("long")


def murmur2(text: Column) -> Column:
    """The signed 32-bit MurmurHash2 of a string's UTF-8 bytes; null for null."""
    digits = F.hex(F.encode(text, "UTF-8"))
    words = F.regexp_extract_all(digits, F.lit("[0-9A-F]{8}"), F.lit(0))

    def add(state: Column, word: Column) -> Column:
        return _times(state).bitwiseXOR(_times(_fold(_times(_little_endian(word)), 24)))

    start = F.octet_length(text).cast("long").bitwiseXOR(F.lit(_SEED))
    rest = F.substr(digits, F.size(words) * 8 + 1)
    hashed = F.aggregate(words, start, add)
    # Up to three bytes are left; they are added without being mixed first.
    last = F.filter(F.array(rest), lambda digits: digits != "")
    hashed = F.aggregate(last, hashed, lambda state, digits: _times(state.bitwiseXOR(_little_endian(digits))))
    hashed = _fold(_times(_fold(hashed, 13)), 15)
    # The upper half of the 32-bit numbers stands for the negative ones.
    return (hashed - F.shiftright(hashed, 31) * (1 << 32)).cast("int")


def topic_partition(key: Column, partitions: int) -> Column:
    """The partition to which producers send a message with this key by default."""
    return (murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")
