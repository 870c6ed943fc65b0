"""Row numbers and running totals over a global ordering, without a single-partition window.

Rows are range-partitioned by the sort key. Each partition is numbered or summed by one task,
and only the per-partition totals are combined to compute each partition's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from staywatch.functions.literals import array_literal
from staywatch.operators.lookup import join_null_safe
from staywatch.sources.scratch import materialize

RANGE_ID = "_range"
ROW_OFFSET = "_place"

# ``monotonically_increasing_id`` stores the row number in this many low bits, and the partition id in the upper bits.
_ROW_BITS = 33


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], is_spread: bool = False
) -> DataFrame:
    """Range-partition and sort ``df``, adding each row's ``RANGE_ID`` and ``ROW_OFFSET`` within it, both 0-based.

    Range boundaries come from nondeterministic sampling, so the result must be evaluated only once.
    With ``is_spread``, ``df`` is assumed to be range-partitioned already and is only sorted within partitions.
    """
    sorted_df = (
        df if is_spread else df.repartitionByRange(*order_by)
    ).sortWithinPartitions(*order_by)
    return sorted_df.withColumns(
        {
            RANGE_ID: spark_partition_id(),
            ROW_OFFSET: monotonically_increasing_id() % 2**_ROW_BITS,
        }
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number. The ``order_by`` ordering must have no ties."""
    numbered_df = materialize(range_partition_and_sort(df, order_by))
    range_sizes = dict(numbered_df.groupBy(RANGE_ID).count().collect())
    range_starts = accumulate(
        (
            range_sizes.get(range_id, 0)
            for range_id in range(max(range_sizes, default=0))
        ),
        initial=1,
    )
    return numbered_df.select(
        *df.columns,
        (get(array_literal(range_starts, "bigint"), RANGE_ID) + col(ROW_OFFSET)).alias(
            output_col
        ),
    )


def sum_over_preceding_ranges(column: str, by: Sequence[str]) -> Column:
    """Sum ``column`` over the group's preceding ranges. Expects one row per range and group."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.sum(column).over(preceding_window)


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``running_<column>`` for each column: the cumulative sum within the group, including the current row."""
    keys = [RANGE_ID, *by]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums_df = materialize(
        df.repartitionByRange(*by, *order_by)
        .withColumn(RANGE_ID, spark_partition_id())
        .repartitionById(num_partitions, RANGE_ID)
        .withColumns(
            {f"_local_{name}": F.sum(name).over(cumulative_window) for name in columns}
        )
    )
    offsets_df = (
        local_sums_df.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *keys,
            *(
                sum_over_preceding_ranges(name, by).alias(f"_carried_{name}")
                for name in columns
            ),
        )
        .filter(col(f"_carried_{columns[0]}").isNotNull())
    )
    total_cols = (
        (col(f"_local_{name}") + zeroifnull(f"_carried_{name}")).alias(
            f"running_{name}"
        )
        for name in columns
    )
    # Only a range's first group can continue from a preceding range, so at most one row per range is broadcast.
    return join_null_safe(local_sums_df, broadcast(offsets_df), keys, "left").select(
        *df.columns, *total_cols
    )
