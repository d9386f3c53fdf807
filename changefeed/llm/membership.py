"""Maps of bits that tell, without a join, which hashes a table surely does not have.

Their size is fixed. With more hashes they rule out fewer, so a join must follow in any case.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two bits are set for each hash, in a map of this many address bits (8 MB).
_MAP_BITS = 26
_LOW = (1 << _MAP_BITS) - 1
_BITS_A_BUCKET = 8 * 4096


def membership_map(rows: DataFrame, column: str) -> np.ndarray:
    """The map of the 64-bit hashes in ``column``."""
    # Spark's bitmap functions count from 1.
    bits = [F.col(column).bitwiseAND(F.lit(_LOW)) + 1, F.shiftrightunsigned(column, _MAP_BITS).bitwiseAND(F.lit(_LOW)) + 1]
    buckets = (
        rows.select(F.explode(F.array(*bits)).alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    present = np.zeros(((1 << _MAP_BITS) // _BITS_A_BUCKET, _BITS_A_BUCKET // 8), np.uint8)
    for row in buckets.collect():
        present[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return present.ravel()


def may_be_present(present: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the map; where it is False, the hash surely is not."""
    found = np.ones(len(hashes), bool)
    for bit in (hashes & np.uint64(_LOW), (hashes >> np.uint64(_MAP_BITS)) & np.uint64(_LOW)):
        found &= (present[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found
