"""Membership and rank lookups in a large, dense set of ids, such as line numbers, without shuffling the probe side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    get,
    lit,
    shiftright,
    transform,
    when,
    zeroifnull,
)

from staywatch.operators.lookup import can_broadcast, table_bytes
from staywatch.operators.ordering import running_totals
from staywatch.sources.scratch import materialize

IS_MEMBER = "_is_member"
SMALLER_MEMBERS = "_smaller_members"

# Each word holds 2**6 ids (one bit per id), and each block holds 2**4 words.
_WORD_BITS, _BLOCK_BITS = 6, 4


class IdSet:
    """A bitmap of a column's non-negative bigints, split into blocks that each store the count of preceding members.

    With ``without_gaps``, empty blocks below the largest member are stored too, so any id can be ranked.
    """

    def __init__(
        self, members_df: DataFrame, id_col: str, without_gaps: bool = False
    ) -> None:
        block_id, word_index, bit_mask = _bit_address(id_col)
        words_df = members_df.groupBy(
            block_id.alias("_block"), word_index.alias("word")
        ).agg(bit_or(bit_mask).alias("bits"))
        self._size = None
        if without_gaps:
            last_block, self._size = words_df.agg(
                F.max("_block"), zeroifnull(F.sum(bit_count("bits")))
            ).first()
            padding_df = members_df.sparkSession.range(last_block or 0).selectExpr(
                "id AS _block", "0 AS word", "0L AS bits"
            )
            words_df = words_df.unionByName(padding_df)
        word_aggs = (
            bit_or(when(col("word") == n, col("bits")).otherwise(0))
            for n in range(2**_BLOCK_BITS)
        )
        blocks_df = words_df.groupBy("_block").agg(
            array(*word_aggs).alias("words"), F.sum(bit_count("bits")).alias("size")
        )
        cumulative_df = running_totals(materialize(blocks_df), [], ["_block"], ["size"])

        def count_before_word(_: Column, index: Column) -> Column:
            block_offset = col("running_size") - col("size")
            return aggregate(
                F.slice("words", 1, index),
                block_offset,
                lambda acc, bits: acc + bit_count(bits),
            )

        prefix_counts = transform("words", count_before_word).alias("_before")
        self._blocks = materialize(
            cumulative_df.select("_block", col("words").alias("_words"), prefix_counts)
        )
        self._is_small = can_broadcast(table_bytes(self._blocks))

    def locate(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add the ``IS_MEMBER`` flag and ``SMALLER_MEMBERS`` count (null if the block is absent) for ``id_col``.

        Bitmaps of up to about 100 million ids are broadcast. Above that, the rows are shuffled once and materialized.
        """
        block_id, word_index, bit_mask = _bit_address(id_col)
        blocks_df = broadcast(self._blocks) if self._is_small else self._blocks
        bits = zeroifnull(get("_words", word_index))
        rank = get("_before", word_index) + bit_count(
            bits.bitwiseAND(_lower_bits_mask(id_col))
        )
        result_df = df.join(blocks_df, block_id == col("_block"), "left").select(
            *df.columns,
            (bits.bitwiseAND(bit_mask) != 0).alias(IS_MEMBER),
            coalesce(rank, lit(self._size)).alias(SMALLER_MEMBERS),
        )
        return result_df if self._is_small else materialize(result_df)


def _bit_address(id_col: str) -> tuple[Column, Column, Column]:
    """Return an id's block number, its word index within the block, and its bit mask within the word."""
    word_index = (shiftright(id_col, _WORD_BITS) % 2**_BLOCK_BITS).cast("int")
    return (
        shiftright(id_col, _WORD_BITS + _BLOCK_BITS),
        word_index,
        _shift_left(1, id_col),
    )


def _lower_bits_mask(id_col: str) -> Column:
    return bitwise_not(_shift_left(-1, id_col))


def _shift_left(bits: int, id_col: str) -> Column:
    return call_function(
        "shiftleft", lit(bits).cast("bigint"), (col(id_col) % 2**_WORD_BITS).cast("int")
    )
