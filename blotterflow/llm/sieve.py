"""A Bloom filter of bounded size for discarding most unmatched keys before a join."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOTS_PER_KEY = 16
_MAX_SLOT_BITS = 28
_BIT_FIELD_OFFSETS = 0, 6, 12


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter over 64-bit hashes, with some false positives but no false negatives.

    The leading bits of a hash select a word of the bitmap, and the next select three bits in it.
    """

    bits: np.ndarray
    shift: int

    @classmethod
    def of(cls, hashes: DataFrame, n_hashes: int) -> "Sieve":
        """Build a filter from a single-column DataFrame with ``n_hashes`` rows."""
        slot_bits = min(
            max((n_hashes * _SLOTS_PER_KEY).bit_length(), 6), _MAX_SLOT_BITS
        )
        shift = 64 - slot_bits
        hash_col = hashes.columns[0]
        bit_masks = (
            F.expr(f"shiftleft(1L, int(({hash_col} >> {shift - offset}) & 63))")
            for offset in _BIT_FIELD_OFFSETS
        )
        word_index = F.shiftright(F.shiftrightunsigned(hash_col, shift), 6).cast("int")
        words_df = hashes.groupBy(word_index).agg(
            F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), bit_masks))
        )
        word_indices, words = (
            column.to_numpy() for column in words_df.toArrow().columns
        )
        bits = np.zeros(2**slot_bits // 64, np.int64)
        bits[word_indices] = words
        return cls(bits, shift)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes.view(np.uint64) >> np.uint64(self.shift)).view(np.int64)
        words = self.bits.take(slots >> 6)
        might_contain = 1
        for offset in _BIT_FIELD_OFFSETS:
            might_contain &= words >> (
                hashes.view(np.int64) >> self.shift - offset & 63
            )
        return might_contain.astype(bool)
