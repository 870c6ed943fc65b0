"""Joins against lookup tables whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from staywatch.functions.literals import quoted
from staywatch.sources.scratch import materialize

BROADCAST_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 64


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a hash table, assuming numeric, string and numeric array columns."""
    string_sizes = [
        f"zeroifnull(octet_length({quoted(name)}))"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    array_sizes = [
        f"8L * zeroifnull(array_size({quoted(name)}))"
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    return expr(" + ".join([f"{ROW_OVERHEAD_BYTES}L", *string_sizes, *array_sizes]))


def table_bytes(df: DataFrame) -> int:
    """Estimate the in-memory broadcast size of ``df`` in a single pass."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def can_broadcast(size_bytes: int) -> bool:
    return size_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is at most ``BROADCAST_BYTES``."""
    return broadcast(df) if can_broadcast(table_bytes(df)) else df


def left_join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Left-join ``rows`` to ``lookup_df``, which must have at most one row per join key. The join is null-safe.

    A lookup table within ``BROADCAST_BYTES`` is broadcast; its size is estimated unless ``lookup_bytes`` is given.
    For a larger table, only the entries for the hot keys in ``rows`` are broadcast. Only rows with
    infrequent keys are then shuffled, so key skew cannot overload a task.
    """
    if lookup_bytes is None:
        lookup_df = materialize(lookup_df)
        lookup_bytes = table_bytes(lookup_df)
    if can_broadcast(lookup_bytes):
        return join_null_safe(rows, broadcast(lookup_df), on, "left")

    key_counts_df = materialize(rows.groupBy(*on).agg(count("*").alias("_uses")))
    row_count, key_bytes = (
        total or 1
        for total in key_counts_df.agg(
            F.sum("_uses"), F.sum(estimate_row_bytes(key_counts_df))
        ).first()
    )
    if can_broadcast(key_bytes):
        # With few distinct keys, as in a micro-batch, a broadcast semi-join filters the lookup table without a shuffle.
        lookup_df = join_null_safe(lookup_df, broadcast(key_counts_df), on, "left_semi")
    entries_df = materialize(join_null_safe(key_counts_df, lookup_df, on, "left"))
    # Hot entries always fit: each one's share of the broadcast limit is at most its share of the rows, which sum to 1.
    is_hot = (
        col("_uses") / row_count >= estimate_row_bytes(entries_df) / BROADCAST_BYTES
    )
    hot_entries_df = broadcast(entries_df.filter(is_hot).drop("_uses"))
    cold_rows_df = join_null_safe(rows, hot_entries_df, on, "left_anti")
    return join_null_safe(rows, hot_entries_df, on, "inner").unionByName(
        join_null_safe(
            cold_rows_df, entries_df.filter(~is_hot).drop("_uses"), on, "left"
        )
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal. The join key columns come from ``left``."""
    right_keys = {name: f"_right_{name}" for name in on}
    condition = [
        col(left_key).eqNullSafe(col(right_key))
        for left_key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def fill_missing_groups(
    groups_df: DataFrame,
    figures: DataFrame,
    on: Sequence[str],
    counts: Sequence[str] = (),
) -> DataFrame:
    """Left-join a fixed set of groups to the aggregates in ``figures``, filling null ``counts`` columns with 0.

    ``figures`` has at most one row per group in ``groups_df``, which bounds the broadcast size.
    """
    # A plain join would infer an IsNotNull filter and push it down to the scan, along with the whole key expression.
    joined_df = join_null_safe(groups_df, broadcast(figures), on, "left")
    return joined_df.fillna(0, list(counts)) if counts else joined_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)
