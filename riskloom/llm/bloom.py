"""A blocked Bloom filter (Putze et al., 2007), built and probed using only DataFrame functions.

A key's hash selects one 512-bit block and sets one bit in each of the block's eight words, so a
probe is a single lookup in a table of blocks.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

BITS_PER_KEY = 16

# Caps the filter at 64 MB. Beyond 33 million keys the false positive rate rises, but there are
# never false negatives.
MAX_BLOCKS = 1 << 20

_WORD_INDICES = range(8)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of `size` blocks, of which only the non-empty ones are stored in `blocks`."""

    blocks: DataFrame
    size: int

    @classmethod
    def build(
        cls, keys_df: DataFrame, bits_per_key: float = BITS_PER_KEY
    ) -> "BlockedBloomFilter":
        """Build a filter from `keys_df`. At 16 bits per key the false positive rate is about 0.1%."""
        num_blocks = min(
            max(1, math.ceil(keys_df.count() * bits_per_key / 512)), MAX_BLOCKS
        )
        key_hash = xxhash64(*keys_df.columns)
        word_aggs = (
            bit_or(_bit_mask(key_hash, i)).alias(f"word_{i}") for i in _WORD_INDICES
        )
        return cls(
            keys_df.groupBy(pmod(key_hash, lit(num_blocks)).alias("block")).agg(
                *word_aggs
            ),
            num_blocks,
        )

    def possible_hits(self, df: DataFrame, *key_columns: str) -> DataFrame:
        """Return the rows whose key may be in the filter, dropping the rest before any shuffle."""
        key_hash = xxhash64(*(df[column] for column in key_columns))
        block_matches = pmod(key_hash, lit(self.size)) == self.blocks["block"]
        bit_checks = (
            self.blocks[f"word_{i}"].bitwiseAND(_bit_mask(key_hash, i)) != 0
            for i in _WORD_INDICES
        )
        return df.join(
            broadcast(self.blocks), reduce(and_, bit_checks, block_matches), "left_semi"
        )


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    bit_index = (
        shiftrightunsigned(xxhash64(key_hash), 6 * word_index)
        .bitwiseAND(63)
        .cast("int")
    )
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
