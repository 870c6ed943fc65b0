"""Population Stability Index (PSI) between a baseline and a candidate sample, overall or by group.

Each comparison is first aggregated into one *histograms* row: the grouping columns, the range ``lo`` to
``hi``, and the arrays ``baseline_counts`` and ``candidate_counts``. :func:`psi_bin_table` and
:func:`psi_summary` build reports from these rows. Bins are equal-width and right-closed, and span the two
samples' pooled range. Nulls are not counted; NaN and infinity must be replaced with null beforehand.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    when,
    zip_with,
)

from staywatch.functions import psi
from staywatch.functions.psi import DEFAULT_BINS, DRIFT_THRESHOLD
from staywatch.operators.lookup import left_join_lookup, join_null_safe, table_bytes
from staywatch.operators.ordering import running_totals
from staywatch.sources.local import create_local_df
from staywatch.sources.scratch import materialize

# Pad the reported outer edges by this amount so that the minimum value falls inside bin 1.
OUTER_EDGE_MARGIN = 0.0001

LISTED_RANGES = 1000
BIN_METRICS = (
    "baseline_rows",
    "candidate_rows",
    "baseline_share",
    "candidate_share",
    "psi_term",
)


def union_samples(
    baseline: DataFrame, candidate: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union ``columns`` of the two samples, adding an ``is_candidate`` flag."""
    return baseline.select(*columns, lit(False).alias("is_candidate")).unionByName(
        candidate.select(*columns, lit(True).alias("is_candidate"))
    )


def aggregate_bin_counts(
    binned_df: DataFrame, by: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Aggregate rows with ``is_candidate`` and ``bin_no`` into baseline and candidate count arrays per group."""
    return binned_df.groupBy(*by).agg(
        *(
            F.max(name).alias(name)
            for name in ("lo", "hi")
            if name in binned_df.columns
        ),
        psi.count_per_bin(bins, "NOT is_candidate").alias("baseline_counts"),
        psi.count_per_bin(bins, "is_candidate").alias("candidate_counts"),
    )


def value_range(rows: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's minimum and maximum value as ``lo`` and ``hi``."""
    return rows.groupBy(*by).agg(
        F.min(value).cast("double").alias("lo"), F.max(value).cast("double").alias("hi")
    )


def pooled_histograms(
    baseline: DataFrame,
    candidate: DataFrame,
    value: str,
    by: Sequence[str] = (),
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Build both samples' histograms per group, using one pass for the ranges and one for the counts."""
    pooled_df = union_samples(baseline, candidate, [*by, value])
    with_range_df = _with_group_stats(pooled_df, value_range(pooled_df, value, by), by)
    return aggregate_bin_counts(
        with_range_df.withColumn("bin_no", psi.equal_width_bin(value, bins)), by, bins
    )


def _with_group_stats(
    rows: DataFrame, figures: DataFrame, by: Sequence[str]
) -> DataFrame:
    if by:
        return left_join_lookup(rows, figures, by)
    return rows.withColumns(
        {
            name: lit(stat).cast("double")
            for name, stat in figures.first().asDict().items()
        }
    )


def histograms_against_baseline(
    baseline: DataFrame,
    samples: DataFrame,
    value: str,
    by: Sequence[str],
    within: Sequence[str] = (),
    bins: int = DEFAULT_BINS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compare each ``by`` group of ``samples`` with all baseline rows that match on the ``within`` columns.

    Each group has its own bins, but the baseline is counted once and is never replicated per group.
    There may be any number of groups, but ``within`` should have low cardinality (e.g. model version).
    ``also`` lists extra aggregations over the samples, computed in the same pass as their bin counts.
    """
    group_keys = [*within, *by]
    baseline_range = value_range(baseline, value, within).toDF(
        *within, "baseline_lo", "baseline_hi"
    )
    ranges = materialize(
        _with_group_stats(
            value_range(samples, value, group_keys), baseline_range, within
        ).select(
            *group_keys,
            least("lo", "baseline_lo").alias("lo"),
            greatest("hi", "baseline_hi").alias("hi"),
        )
    )
    candidate_counts = (
        left_join_lookup(samples, ranges, group_keys, table_bytes(ranges))
        .withColumn("bin_no", psi.equal_width_bin(value, bins))
        .groupBy(*group_keys, "lo", "hi")
        .agg(psi.count_per_bin(bins).alias("candidate_counts"), *also)
    )
    join_keys = [*within, "lo", "hi"]
    distinct_ranges = ranges.filter(col("lo").isNotNull()).select(*join_keys).distinct()
    collected_ranges = distinct_ranges.limit(LISTED_RANGES + 1).collect()
    if len(collected_ranges) <= LISTED_RANGES:
        cell_counts = CellCounts(
            baseline,
            value,
            within,
            [(row.lo, row.hi) for row in collected_ranges],
            bins,
        )
        histogram_rows = [
            (*row, cell_counts.histogram(tuple(row[:-2]), row.lo, row.hi).tolist())
            for row in collected_ranges
        ]
        schema = f"{distinct_ranges.schema.toDDL()}, baseline_counts array<bigint>"
        baseline_counts = broadcast(
            create_local_df(baseline.sparkSession, histogram_rows, schema)
        )
        return join_null_safe(candidate_counts, baseline_counts, join_keys, "left")
    return left_join_lookup(
        candidate_counts,
        _count_by_sorting(baseline, value, within, distinct_ranges, bins),
        join_keys,
    )


class CellCounts:
    """Computes per-group histograms for a small set of (lo, hi) ranges in a single pass.

    The bin edges of all ranges divide the axis into intervals (cells). Values are counted per cell, and
    each bin is a sum of consecutive cells. Memory scales with groups times ranges, not with row count.
    """

    def __init__(
        self,
        rows: DataFrame,
        value: str,
        by: Sequence[str],
        ranges: Iterable[tuple[float, float]],
        bins: int,
    ) -> None:
        self._bins = bins
        self._edges = np.unique(
            [
                0.0,
                *(edge for lo, hi in ranges for edge in psi.inner_edges(lo, hi, bins)),
            ]
        )
        # Bucketizer buckets are left-closed; shifting each split to the next double makes them right-closed.
        splits = [-math.inf, *np.nextafter(self._edges, math.inf).tolist(), math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol=value, outputCol="_cell", handleInvalid="keep"
        )
        counts_df = (
            bucketizer.transform(rows.select(*by, value)).groupBy(*by, "_cell").count()
        )
        self._counts: dict[tuple, np.ndarray] = {}
        for *group, cell, count in counts_df.collect():
            if cell is not None:
                self._cells_of(tuple(group))[int(cell)] = count

    def _cells_of(self, group: tuple) -> np.ndarray:
        if group not in self._counts:
            self._counts[group] = np.zeros(len(self._edges) + 1, dtype=np.int64)
        return self._counts[group]

    def histogram(self, group: tuple, lo: float, hi: float) -> np.ndarray:
        """Return the group's bin counts for one of the ranges passed to the constructor."""
        cumulative_counts = np.cumsum(self._cells_of(group))
        edge_indices = np.searchsorted(self._edges, psi.inner_edges(lo, hi, self._bins))
        return np.diff(
            cumulative_counts[edge_indices], prepend=0, append=cumulative_counts[-1]
        )


def _count_by_sorting(
    rows: DataFrame, value: str, by: Sequence[str], ranges: DataFrame, bins: int
) -> DataFrame:
    """Build histograms for any number of ranges by sorting bin edges with the values and taking cumulative counts."""
    upper_edges = array(*psi.inner_edges(col("lo"), col("hi"), bins), lit(math.inf))
    edges_df = ranges.select(
        "*", explode(upper_edges).alias("point"), lit(0).alias("count")
    )
    value_counts_df = (
        rows.filter(col(value).isNotNull())
        .groupBy(*by, col(value).cast("double").alias("point"))
        .count()
    )
    combined_df = value_counts_df.unionByName(edges_df, allowMissingColumns=True)
    cumulative_df = running_totals(
        combined_df, by, ["point", desc("count")], ["count"]
    ).filter(col("count") == 0)
    totals_df = cumulative_df.groupBy(*by, "lo", "hi").agg(
        sort_array(collect_list("running_count")).alias("totals")
    )
    bin_counts = expr(
        "transform(totals, (total, i) -> total - coalesce(get(totals, i - 1), 0))"
    )
    return totals_df.select(*by, "lo", "hi", bin_counts.alias("baseline_counts"))


def psi_bin_table(histograms: DataFrame) -> DataFrame:
    """Return one row per comparison and bin, with bin_no, each sample's row count and share, and psi_term.

    If a sample is empty, its shares and psi_term are null.
    """
    passthrough_cols = [
        name for name in histograms.columns if not name.endswith("_counts")
    ]
    count_pairs = posexplode(arrays_zip("baseline_counts", "candidate_counts")).alias(
        "_index", "_pair"
    )
    sample_names = ("baseline", "candidate")
    counts = {sample: col(f"_pair.{sample}_counts") for sample in sample_names}
    return (
        histograms.select("*", count_pairs)
        .select(
            *passthrough_cols,
            (col("_index") + 1).alias("bin_no"),
            *(counts[sample].alias(f"{sample}_rows") for sample in sample_names),
            *(
                psi.smoothed_proportion(
                    counts[sample], psi.sum_counts(f"{sample}_counts")
                ).alias(f"{sample}_share")
                for sample in sample_names
            ),
        )
        .withColumn(
            "psi_term", psi.psi_term(col("baseline_share"), col("candidate_share"))
        )
    )


def reported_edge(edge_index: Column, bins: int = DEFAULT_BINS) -> Column:
    """Return the bin edge at ``edge_index`` (0 to ``bins``) of the row's range, padding the outer edges."""
    lo, hi = col("lo"), col("hi")
    return (
        when(edge_index == 0, lo - OUTER_EDGE_MARGIN)
        .when(edge_index == bins, hi + OUTER_EDGE_MARGIN)
        .otherwise(lo + (hi - lo) * edge_index / bins)
    )


def compare_bins(
    baseline: DataFrame, candidate: DataFrame, value: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Return the :func:`psi_bin_table` of two ungrouped samples, with each bin's lower_edge and upper_edge."""
    bins_df = psi_bin_table(pooled_histograms(baseline, candidate, value, bins=bins))
    bin_no = col("bin_no")
    return bins_df.select(
        "bin_no",
        reported_edge(bin_no - 1, bins).alias("lower_edge"),
        reported_edge(bin_no, bins).alias("upper_edge"),
        *BIN_METRICS,
    )


def sum_bin_metrics(bins: DataFrame) -> DataFrame:
    """Sum each metric of a bin table into a single row. The sum of ``psi_term`` is the PSI."""
    return bins.agg(*(F.sum(name).alias(name) for name in BIN_METRICS))


def psi_summary(
    histograms: DataFrame, keep: Sequence[str], threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Return ``keep``, baseline_rows, candidate_rows, psi (null if a sample is empty) and drifted per comparison."""
    with_totals_df = histograms.withColumns(
        {
            "baseline_rows": psi.sum_counts("baseline_counts"),
            "candidate_rows": psi.sum_counts("candidate_counts"),
        }
    )
    terms = zip_with(
        "baseline_counts",
        "candidate_counts",
        lambda baseline, candidate: psi.psi_term(
            psi.smoothed_proportion(baseline, col("baseline_rows")),
            psi.smoothed_proportion(candidate, col("candidate_rows")),
        ),
    )
    psi_value = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return with_totals_df.select(
        *keep, "baseline_rows", "candidate_rows", psi_value.alias("psi")
    ).withColumn("drifted", psi.is_drifted(col("psi"), threshold))
