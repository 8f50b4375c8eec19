"""A fixed-size bitmap of hashes, small enough to send to every task however many hashes there are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter, as a power of two: 2^26 bits are 8 MB. Fuller filters let more through, never less.
BITS = 26


class KeyFilter:
    """Tells which hashes may be in a column; those it turns down are not."""

    def __init__(self, keys: DataFrame, column: str, bits: int = BITS):
        self.shift = 64 - bits
        place = F.shiftrightunsigned(column, self.shift)
        words = (keys.groupBy(F.shiftrightunsigned(place, 6).cast("int").alias("word"))
                 .agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned({column}, {self.shift}) & 63))")).alias("bits"))
                 .toArrow())
        self.words = np.zeros(1 << (bits - 6), dtype=np.uint64)
        self.words[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    def __contains__(self, key: int) -> bool:
        return bool(self.has(np.array([key], dtype=np.uint64))[0])

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(self.shift)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0
