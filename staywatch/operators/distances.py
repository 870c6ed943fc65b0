"""Two-sample distances that, unlike the stability index, do not depend on binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, try_divide

from staywatch.operators.lookup import left_join_lookup
from staywatch.operators.ordering import running_totals
from staywatch.operators.stability import union_samples

SIDES = ("baseline", "candidate")


def sample_distances(
    baseline: DataFrame, candidate: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return baseline_rows, candidate_rows and two exact distances (null if either sample is empty) per group.

    ``ks_distance`` (Kolmogorov-Smirnov) is the maximum gap between the two empirical CDFs.
    ``wasserstein_distance`` is the area between them: the average shift of the values, in their original
    unit. Nulls are ignored; NaN and infinity must be replaced with null beforehand. Equal values are aggregated
    before the shuffle and the distinct values are range-partitioned for sorting, so no group has to fit in one task.
    """
    samples_df = union_samples(baseline, candidate, [*group_cols, value_col]).filter(
        isnotnull(value_col)
    )
    counts_df = samples_df.groupBy(*group_cols, value_col).agg(
        count_if(~col("is_candidate")).alias("baseline"),
        count_if("is_candidate").alias("candidate"),
    )
    cumulative_df = running_totals(counts_df, group_cols, [value_col], SIDES)
    group_stats_df = cumulative_df.groupBy(*group_cols).agg(
        *(F.sum(side).alias(f"{side}_rows") for side in SIDES),
        F.min(value_col).alias("lo"),
    )
    cdfs = [try_divide(f"running_{side}", f"{side}_rows") for side in SIDES]
    prev_cdfs = [
        try_divide(col(f"running_{side}") - col(side), f"{side}_rows") for side in SIDES
    ]
    prev_cdf_gap, cdf_gap = (
        F.abs(baseline_cdf - candidate_cdf)
        for baseline_cdf, candidate_cdf in (prev_cdfs, cdfs)
    )
    # Summation by parts gives the area without needing the adjacent value, which may be in another partition.
    area = F.sum((col(value_col) - col("lo")) * (prev_cdf_gap - cdf_gap))
    grouped = left_join_lookup(cumulative_df, group_stats_df, group_cols).groupBy(
        *group_cols, "baseline_rows", "candidate_rows"
    )
    return grouped.agg(
        F.max(cdf_gap).alias("ks_distance"), area.alias("wasserstein_distance")
    )
