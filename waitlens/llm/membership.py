"""A Bloom filter over the hashes of a table, built by Spark.

It keeps rows that cannot match from being shuffled to a join. The join itself
decides, so a filter that is too full only lets more rows through. It has about
sixteen places for each hash, up to a size that every task can hold.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewest and most places in the filter (4 kB and 64 MB), places for each hash, and how many of them it takes.
LEAST_BITS, MOST_BITS = 1 << 15, 1 << 29
BITS_A_HASH, PROBES = 16, 3
#: Bits of a hash between the starts of its places.
STEP = 16


class Membership:
    """Says which 64-bit hashes may be in the table it was built from."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits  # uint8, a power of two of them
        self.last = np.uint64(8 * len(bits) - 1)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        held = np.ones(len(hashes), bool)
        some = np.arange(len(hashes))
        for i in range(PROBES):
            place = (hashes[some] >> np.uint64(STEP * i)) & self.last
            some = some[(self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0]
        held[:] = False
        held[some] = True
        return held


def membership(table: DataFrame, column: str) -> Membership:
    """The filter of a column of longs; one map of 4 kB per 32,768 places reaches the driver."""
    size = min(max(LEAST_BITS, 1 << (BITS_A_HASH * table.count() - 1).bit_length()), MOST_BITS)
    places = F.array(*[F.shiftrightunsigned(F.col(column), STEP * i).bitwiseAND(F.lit(size - 1)) for i in range(PROBES)])
    maps = (
        table.select(F.explode(places).alias("place"))
        .groupBy(F.bitmap_bucket_number(F.col("place") + 1).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("place") + 1)).alias("bits"))
        .collect()
    )
    bits = np.zeros(size // 8, np.uint8)
    for row in maps:
        part = np.frombuffer(row.bits, np.uint8)
        start = (row.bucket - 1) * len(part)
        bits[start : start + len(part)] = part
    return Membership(bits)
