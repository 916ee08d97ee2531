"""Blocked Bloom filters, built and probed using only DataFrame operations.

Each key hashes to one 64-bit block and to one bit in each of its four lanes. A filter is stored as
a table of non-empty blocks with at most ``MAX_BLOCKS`` rows of two longs, which bounds the
broadcast size. A saturated filter only passes more false positives to the exact check downstream.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.storage.scratch import materialize

MAX_BLOCKS = 2**22
KEYS_PER_BLOCK = 4
_LANES = 4
_LANE_BITS = 16


@dataclass(frozen=True)
class BloomFilter:
    """A filter of ``size`` blocks (a power of two), stored as ``bits`` per non-empty ``block``."""

    blocks: DataFrame
    size: int

    @classmethod
    def of_keys(cls, df: DataFrame, key: str) -> "BloomFilter":
        """Build a filter containing every key in ``df``."""
        size = min(_next_power_of_two(df.count() // KEYS_PER_BLOCK), MAX_BLOCKS)
        block_masks = df.select(
            _block_index(key, size).alias("block"), _mask(key).alias("bits")
        )
        return cls._folded(block_masks, size)

    @classmethod
    def of_repeated_keys(
        cls, df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """Build a filter containing every key that occurs more than once.

        A counting Bloom filter with one block per row is pre-aggregated map-side and stays
        distributed. Only bits that were set at least twice are folded into the bounded result.
        """
        size = _next_power_of_two(df.count())
        key_bits = df.select(
            _block_index(key, size).alias("block"),
            F.explode(F.array(*_bits(key))).alias("bit"),
        )
        repeated_bits = (
            key_bits.groupBy("block", "bit")
            .count()
            .where("count > 1")
            .groupBy("block")
            .agg(F.bit_or("bit").alias("bits"))
            .where(F.bit_count("bits") >= _LANES)
        )
        return cls._folded(repeated_bits, min(size, _next_power_of_two(max_blocks)))

    @classmethod
    def _folded(cls, block_masks: DataFrame, size: int) -> "BloomFilter":
        blocks = block_masks.groupBy((F.col("block") % size).alias("block"))
        return cls(materialize(blocks.agg(F.bit_or("bits").alias("bits"))), size)

    def possible(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key may be in the filter, without a shuffle."""
        return self._probe(df, key, "left_semi")

    def impossible(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, without a shuffle."""
        return self._probe(df, key, "left_anti")

    def _probe(self, df: DataFrame, key: str, how: str) -> DataFrame:
        blocks = F.broadcast(self.blocks)
        mask = _mask(key)
        all_set = blocks["bits"].bitwiseAND(mask) == mask
        return df.join(
            blocks, (blocks["block"] == _block_index(key, self.size)) & all_set, how
        )


def bloom_join(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, dropping most unmatched ``large_df`` rows before the shuffle."""
    return (
        BloomFilter.of_keys(small_df, key).possible(large_df, key).join(small_df, key)
    )


def bloom_left_join(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``, letting most unmatched ``large_df`` rows bypass the shuffle."""
    bloom = BloomFilter.of_keys(small_df, key)
    joined = bloom.possible(large_df, key).join(small_df, key, "left")
    return joined.unionByName(bloom.impossible(large_df, key), allowMissingColumns=True)


def _next_power_of_two(minimum: int) -> int:
    return 2 ** max(minimum - 1, 0).bit_length()


def _block_index(key: str, size: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 4 * _LANES) % size


def _bits(key: str) -> list[Column]:
    shifts = (
        F.pmod(F.shiftright(F.xxhash64(key), 4 * lane), _LANE_BITS) + _LANE_BITS * lane
        for lane in range(_LANES)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), n.cast("int"))
        for n in shifts
    ]


def _mask(key: str) -> Column:
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), _bits(key))
