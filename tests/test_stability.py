import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from staywatch.functions.psi import is_drifted, psi_from_counts
from staywatch.operators import lookup, stability
from staywatch.operators.stability import (
    compare_bins,
    histograms_against_baseline,
    psi_summary,
    pooled_histograms,
)
from staywatch.sources.local import create_local_df
from tests import brute_force
from tests.builders import column
from tests.comparison import assert_same_rows


def sample(spark, values):
    return column(
        spark, [None if value is None else float(value) for value in values], "double"
    )


@pytest.mark.parametrize(
    ("baseline", "candidate", "counts", "psi"),
    [
        pytest.param(
            [1, 2, 4], [4, 1, 2, None], ([2, 0, 1], [2, 0, 1]), 0.0, id="identical"
        ),
        pytest.param(
            [0, 0.5, 0.5, 1],
            [0, 1, 1, 1],
            ([3, 1], [1, 3]),
            1.098612,
            id="value on an edge",
        ),
        pytest.param(
            [0, 1, 2, 3],
            [0, 0, 3, 3],
            ([2, 1, 1], [2, 0, 2]),
            2.128516,
            id="bin empty on one side",
        ),
        pytest.param(
            [0, 0], [1, 1], ([2] + [0] * 9, [0] * 9 + [2]), 18.418839, id="disjoint"
        ),
        pytest.param([5, 5], [5, 5], ([2, 0], [2, 0]), 0.0, id="constant"),
        pytest.param([], [1, 2], ([0, 0], [1, 1]), None, id="empty side"),
    ],
)
def test_histograms_and_psi_match_known_values(spark, baseline, candidate, counts, psi):
    histograms_df = pooled_histograms(
        sample(spark, baseline), sample(spark, candidate), "x", bins=len(counts[0])
    )
    (row,) = psi_summary(
        histograms_df, ["baseline_counts", "candidate_counts"]
    ).collect()
    assert (row.baseline_counts, row.candidate_counts) == counts
    assert row.psi == pytest.approx(psi, abs=1e-6)
    assert row.drifted is bool(psi)


def test_smoothing_applies_only_to_empty_bins(spark):
    baseline_df = spark.range(20_000).selectExpr("double(id = 0) AS x")
    last_bin = max(compare_bins(baseline_df, sample(spark, [0]), "x").collect())
    assert (last_bin.baseline_share, last_bin.candidate_share, last_bin.upper_edge) == (
        0.00005,
        0.0001,
        1.0001,
    )


def test_drift_is_flagged_strictly_above_threshold(spark):
    drift_flags_df = sample(spark, [0.1, 0.10000001, None]).select(is_drifted(col("x")))
    assert drift_flags_df.collect() == [(False,), (True,), (False,)]


@pytest.mark.parametrize("few_groups", [True, False])
def test_grouped_histograms_use_shared_baseline_and_per_group_bins(
    spark, monkeypatch, many_partitions, few_groups
):
    if not few_groups:
        monkeypatch.setattr(stability, "LISTED_RANGES", 2)
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 300)
    rng = random.Random(3)
    bin_edge_values = [-0.0, *(float(rng.randint(-5, 5)) for _ in range(200))]
    baselines = {1: bin_edge_values, 2: [rng.random() for _ in range(50)], 3: []}
    groups = {
        (version, name): [float(rng.randint(-bound, bound)) for _ in range(60)]
        for version in baselines
        for name, bound in {None: 2, "a": 5, "b": 10, "c": 37}.items()
    }
    histograms_df = histograms_against_baseline(
        create_local_df(
            spark,
            [(v, x) for v, values in baselines.items() for x in values],
            "v int, x double",
        ),
        create_local_df(
            spark,
            [(*g, x) for g, values in groups.items() for x in values],
            "v int, g string, x double",
        ),
        "x",
        by=["g"],
        within=["v"],
    )
    expected = [
        (*g, *brute_force.pooled_histograms(baselines[g[0]], values))
        for g, values in groups.items()
    ]
    assert_same_rows(
        histograms_df.select("v", "g", "baseline_counts", "candidate_counts"), expected
    )


HISTOGRAMS = (
    st.lists(st.integers(0, 10**6), min_size=10, max_size=10).filter(any).map(np.array)
)


@given(HISTOGRAMS, HISTOGRAMS)
def test_psi_is_symmetric_and_non_negative(baseline_counts, candidate_counts):
    psi = psi_from_counts(baseline_counts, candidate_counts)
    assert psi >= 0 and psi_from_counts(baseline_counts, baseline_counts) == 0
    assert psi == pytest.approx(psi_from_counts(candidate_counts, baseline_counts))
    assert psi == pytest.approx(
        brute_force.psi_of_histograms(baseline_counts, candidate_counts)
    )
