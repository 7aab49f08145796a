"""A size-bounded Bloom filter that lets a scan skip hashes a downstream join would drop."""

from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, isnotnull, shiftrightunsigned

_LEAST_SLOT_BITS, _MOST_SLOT_BITS = 10, 22
_BIT_OFFSETS = (0, 6, 12, 18)


class BloomFilter:
    """A blocked Bloom filter that sets four bits in one 64-bit slot per hash and uses at most 32 MB.

    It has no false negatives. The false positive rate rises beyond a few million hashes, which
    increases shuffle volume but does not affect results.
    """

    def __init__(self, slots: np.ndarray):
        self._slots = slots
        self._shift = 65 - len(slots).bit_length()

    @classmethod
    def of(cls, df: DataFrame, hash_col: str) -> Self:
        """Build a filter from a materialized DataFrame's column of well-mixed hashes, aggregating by slot in Spark."""
        slot_bits = min(
            max(df.count().bit_length() + 1, _LEAST_SLOT_BITS), _MOST_SLOT_BITS
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {offset}) & 63))"
            for offset in _BIT_OFFSETS
        )
        slot = shiftrightunsigned(hash_col, 64 - slot_bits).alias("slot")
        occupied_slots = (
            df.filter(isnotnull(hash_col))
            .groupBy(slot)
            .agg(bit_or(expr(bitmask_sql)).alias("bits"))
            .toArrow()
        )
        slots = np.zeros(1 << slot_bits, np.int64)
        slots[occupied_slots["slot"].to_numpy()] = occupied_slots["bits"].to_numpy()
        return cls(slots.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        slots = self._slots.take((hashes >> self._shift).view(np.int64))
        candidates = np.flatnonzero((slots >> (hashes & 63) & 1).astype(bool))
        for offset in _BIT_OFFSETS[1:]:
            candidates = candidates[
                (slots[candidates] >> (hashes[candidates] >> offset & 63) & 1).astype(
                    bool
                )
            ]
        return candidates
