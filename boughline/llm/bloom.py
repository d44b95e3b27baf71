"""A split-block Bloom filter (Putze, Sanders and Singler, 2007) as a table, in built-in functions alone.

A key chooses one row of the table and sets one bit in each of that row's words. The table has a fixed
greatest size, so it can be broadcast where the keys themselves cannot.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boughline.scratch import materialize

# With eight words of 64 bits in a block, a filter has at most 32 MB of bits.
MAX_BLOCKS = 1 << 19
# At this load one foreign key in a thousand passes, and at four times the load one in three.
KEYS_PER_BLOCK = 32
MAX_KEYS = 4 * KEYS_PER_BLOCK * MAX_BLOCKS

_WORDS_PER_BLOCK = 8
_BIT_INDEX_WIDTH = 6


class BloomFilter:
    """Holds the first column of ``keys``. Their ``count`` sizes the filter and affects only how many others pass."""

    def __init__(self, keys: DataFrame, count: int) -> None:
        self._size = min(count // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        words = (F.bit_or(bit).alias(name) for name, bit in _bit_masks(keys[0]).items())
        self._blocks = F.broadcast(
            materialize(keys.groupBy(self._block(keys[0]).alias("block")).agg(*words))
        )

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Return the rows whose ``key`` may be held, and those whose ``key`` surely is not, without any shuffle.

        ``key`` must have the type of the held keys.
        """
        are_set = (
            self._blocks[name].bitwiseAND(bit) != 0
            for name, bit in _bit_masks(key).items()
        )
        passes = reduce(and_, are_set, self._blocks["block"] == self._block(key))
        return rows.join(self._blocks, passes, "left_semi"), rows.join(
            self._blocks, passes, "left_anti"
        )

    def _block(self, key: Column) -> Column:
        # Hashing twice makes the block independent of the bits.
        return F.pmod(F.xxhash64(F.xxhash64(key)), F.lit(self._size))


def _bit_masks(key: Column) -> dict[str, Column]:
    """The key's bit in each word, whose place is read from a part of its hash."""
    places = (
        F.shiftrightunsigned(F.xxhash64(key), word * _BIT_INDEX_WIDTH)
        for word in range(_WORDS_PER_BLOCK)
    )
    return {
        f"word_{word}": F.call_function(
            "shiftleft", F.expr("1L"), place.bitwiseAND(63).cast("int")
        )
        for word, place in enumerate(places)
    }
