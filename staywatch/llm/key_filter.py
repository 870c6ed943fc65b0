"""A blocked Bloom filter (Putze et al., 2007) over a table's keys, using only built-in Spark expressions.

A key's hash selects one block and ``NUM_HASHES`` bits within it. The filter is a table with one bitmap per
block. It never exceeds its size limit, so it can be broadcast even when the keys themselves are too large.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    least,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
    zeroifnull,
)

from staywatch.llm.batches import temp_column_name

NUM_HASHES = 3
# Spark's bitmaps have a fixed size.
POSITION_BITS = 15
BLOCK_BITS = 2**POSITION_BITS
# The false positive rate is 0.5% at the target bits per key and almost 50% at the minimum.
WANTED_BITS_PER_KEY, LEAST_BITS_PER_KEY = 16, 2


@dataclass(frozen=True)
class BloomFilter:
    """Approximate membership filter on the ``key`` columns, with no false negatives. Null is a valid key."""

    key: Sequence[str]
    blocks: int
    bitmaps: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame, count: int, max_bytes: int) -> BloomFilter | None:
        """Build a filter from the ``count`` rows of ``keys_df``.

        Returns ``None`` if the false positive rate would be too high within ``max_bytes``.
        """
        blocks = min(
            math.ceil(max(count, 1) * WANTED_BITS_PER_KEY / BLOCK_BITS),
            8 * max_bytes // BLOCK_BITS,
        )
        if not blocks or blocks * BLOCK_BITS < count * LEAST_BITS_PER_KEY:
            return None
        key_hash = col("hash")
        hashes_df = keys_df.select(xxhash64(*keys_df.columns).alias("hash")).withColumn(
            "block", _block_index(key_hash, blocks)
        )
        # Repartitioning the hashes first is cheaper than having every task shuffle a partial bitmap for every block.
        bits_df = hashes_df.repartition("block").select(
            "block", explode(array(*_bit_positions(key_hash))).alias("position")
        )
        return cls(
            keys_df.columns,
            blocks,
            bits_df.groupBy("block").agg(bitmap_construct_agg("position")),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without shuffling it.

        The key columns must have the same types as those used to build the filter.
        """
        block_col = temp_column_name()
        bitmap_col = temp_column_name()
        key_hash = xxhash64(*self.key)
        bitmaps_df = broadcast(self.bitmaps.toDF(block_col, bitmap_col))
        joined_df = df.join(
            bitmaps_df, _block_index(key_hash, self.blocks) == col(block_col), "left"
        )
        might_match = (
            zeroifnull(
                least(
                    *(
                        _get_bit(col(bitmap_col), position)
                        for position in _bit_positions(key_hash)
                    )
                )
            )
            == 1
        )
        return joined_df.filter(might_match).drop(
            block_col, bitmap_col
        ), joined_df.filter(~might_match).drop(block_col, bitmap_col)


def _block_index(key_hash: Column, blocks: int) -> Column:
    return shiftrightunsigned(key_hash, NUM_HASHES * POSITION_BITS) % blocks


def _bit_positions(key_hash: Column) -> list[Column]:
    return [
        shiftrightunsigned(key_hash, i * POSITION_BITS).bitwiseAND(BLOCK_BITS - 1)
        for i in range(NUM_HASHES)
    ]


def _get_bit(bitmap: Column, position: Column) -> Column:
    byte = conv(
        F.hex(substring(bitmap, (shiftright(position, 3) + 1).cast("int"), 1)), 16, 10
    ).cast("int")
    return getbit(byte, (position % 8).cast("int"))
