"""Find exact cutoffs in a ranking by margin without sorting most of the rows.

The first pass counts rows in a fixed number of margin bands to identify the few bands that can contain
a cutoff. The second pass keeps those bands at full granularity and aggregates every other band into
a single row. The remaining sort is distributed, so it scales even if all margins fall in one band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, when, zeroifnull

from staywatch.operators.lookup import left_join_lookup
from staywatch.operators.metrics import class_counts, safe_divide, with_band
from staywatch.operators.ordering import running_totals
from staywatch.operators.selection import latest_per_key

BANDS_PER_UNIT = 512


def _band_summary(banded_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return counts for each band, the bands above it and its whole group. A group has at most 16,385 bands."""
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts_df = banded_df.groupBy(*group_cols, "band").agg(
        F.count("*").alias("rows"), count_if("churned").alias("churners")
    )
    return counts_df.withColumns(
        {
            "rows_above": zeroifnull(F.sum("rows").over(preceding_window)),
            "churners_above": zeroifnull(F.sum("churners").over(preceding_window)),
            "all_rows": F.sum("rows").over(group_window),
            "all_churners": F.sum("churners").over(group_window),
        }
    )


def _f1(true_positives: Column, predicted_positives: Column) -> Column:
    return safe_divide(2 * true_positives, predicted_positives + col("all_churners"))


def _flag_candidate_bands(banded_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Set ``may_win`` for each band whose F1 upper bound is at least the best F1 at any band boundary."""
    group_window = Window.partitionBy(*group_cols)
    true_positives = col("churners_above") + col("churners")
    predicted_positives = col("rows_above") + col("rows")
    f1_upper_bound = _f1(true_positives, col("rows_above") + col("churners"))
    default_counts = [
        zeroifnull(F.max(when(col("band") > 0, count)).over(group_window))
        for count in (true_positives, predicted_positives)
    ]
    return _band_summary(banded_df, group_cols).select(
        *group_cols,
        "band",
        "all_churners",
        _f1(*default_counts).alias("default_f1"),
        (
            f1_upper_bound
            >= F.max(_f1(true_positives, predicted_positives)).over(group_window)
        ).alias("may_win"),
    )


def best_f1_thresholds(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find the inclusive margin threshold that maximizes F1 for each group with churners.

    Ties go to the highest margin. Returns ``group_cols``, threshold, flagged_rows, true_positives, f1, and
    default_f1, the F1 from flagging all positive margins.
    """
    banded_df = with_band(scored_df, BANDS_PER_UNIT)
    counts_df = (
        left_join_lookup(
            banded_df,
            _flag_candidate_bands(banded_df, group_cols),
            [*group_cols, "band"],
        )
        .filter(col("all_churners") > 0)
        .groupBy(
            *group_cols,
            "all_churners",
            "default_f1",
            "band",
            when(col("may_win"), col("margin")).alias("apart"),
        )
        .agg(F.min("margin").alias("threshold"), *class_counts())
    )
    cumulative_df = running_totals(
        counts_df, group_cols, [desc("threshold")], ["churners", "stayers"]
    )
    true_positives = col("running_churners")
    predicted_positives = col("running_churners") + col("running_stayers")
    metrics_df = cumulative_df.select(
        *group_cols,
        "threshold",
        predicted_positives.alias("flagged_rows"),
        true_positives.alias("true_positives"),
        _f1(true_positives, predicted_positives).alias("f1"),
        "default_f1",
    )
    return latest_per_key(metrics_df, group_cols, ["f1", "threshold"])


def gains_table(scored_df: DataFrame, key: str, parts: int = 10) -> DataFrame:
    """Count churners in ``parts`` equal-sized buckets of rows, ordered by descending margin, then ascending ``key``.

    Returns part, row_count, churners, min_margin, cumulative_recall and lift.
    """

    def rank_to_bucket(rank_expr: str) -> Column:
        return expr(f"int({parts} * ({rank_expr} - 1) DIV all_rows) + 1")

    banded_df = with_band(scored_df, BANDS_PER_UNIT)
    spans_buckets = rank_to_bucket("rows_above + 1") != rank_to_bucket(
        "rows_above + rows"
    )
    bands_df = _band_summary(banded_df, []).select(
        "band", "all_rows", "all_churners", spans_buckets.alias("is_cut")
    )
    counts_df = (
        left_join_lookup(banded_df, bands_df, ["band"])
        .groupBy(
            "all_rows",
            "all_churners",
            "band",
            when(col("is_cut"), col(key)).alias("apart"),
        )
        .agg(
            F.min("margin").alias("margin"),
            F.count("*").alias("rows"),
            count_if("churned").alias("churners"),
        )
    )
    totals_df = (
        running_totals(counts_df, [], [desc("margin"), "apart"], ["rows", "churners"])
        .groupBy(
            "all_rows", "all_churners", rank_to_bucket("running_rows").alias("part")
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("churners").alias("churners"),
            F.min("margin").alias("min_margin"),
            F.max("running_churners").alias("reached"),
        )
    )
    return totals_df.select(
        "part",
        "row_count",
        "churners",
        "min_margin",
        safe_divide("reached", "all_churners").alias("cumulative_recall"),
        safe_divide(
            safe_divide("churners", "row_count"),
            safe_divide("all_churners", "all_rows"),
        ).alias("lift"),
    )
