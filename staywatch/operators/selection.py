"""Skew-tolerant selection of the latest row or the top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, max_by, pmod, row_number, struct, xxhash64

from staywatch.layout import RecordLayout

NUM_SALT_BUCKETS = 64


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order`` values. Nulls sort lowest.

    Partial aggregation runs before the shuffle, so a hot key sends only one row per input task.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order)).alias("_winner")
    return (
        rows.groupBy(*keys)
        .agg(latest_row)
        .select(*keys, "_winner.*")
        .select(*rows.columns)
    )


def latest_per_customer(snapshot: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return the latest row for each customer in a snapshot, dropping rows with a null identifier."""
    identified_df = snapshot.filter(col(layout.identifier).isNotNull())
    return latest_per_key(identified_df, [layout.identifier], [layout.key])


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    count: int,
    unique_col: str,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``count`` rows of each group, ranked from 1 in ``rank_col``.

    Rows are first ranked and filtered within salt buckets hashed from ``unique_col``, so the task
    that computes a group's final ranking sees at most ``NUM_SALT_BUCKETS * count`` of its rows.
    """

    def select_top_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn(rank_col, rank).filter(col(rank_col) <= count)

    salted_df = rows.withColumn(
        "_salt", pmod(xxhash64(unique_col), lit(NUM_SALT_BUCKETS))
    )
    return select_top_rows(
        select_top_rows(salted_df, [*by, "_salt"]).drop("_salt", rank_col), by
    )
