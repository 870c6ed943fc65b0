import numpy as np
import pytest

from staywatch.operators.distances import sample_distances
from staywatch.reports.retention import survival_curves
from staywatch.sources.local import create_local_df
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_ks_and_wasserstein_distances_match_numpy_reference(spark):
    rng = np.random.default_rng(0)
    old = np.sort(rng.normal(0, 1, 500).round(1))
    new = np.sort(rng.normal(0.3, 2, 500).round(1))
    points = np.union1d(old, new)
    ks_statistic = (
        np.abs(
            np.searchsorted(old, points, "right")
            - np.searchsorted(new, points, "right")
        ).max()
        / 500
    )
    baseline = [
        *((None, x) for x in old.tolist()),
        ("apart", 1.0),
        ("apart", None),
        ("same", 2.0),
        ("gone", 1.0),
    ]
    candidate = [
        *((None, x) for x in new.tolist()),
        ("apart", 4.0),
        ("apart", 6.0),
        ("same", 2.0),
        ("same", 2.0),
    ]
    sample_dfs = (
        create_local_df(spark, rows, "g string, x double")
        for rows in (baseline, candidate)
    )
    expected = [
        (None, 500, 500, float(ks_statistic), float(np.abs(old - new).mean())),
        ("apart", 1, 2, 1.0, 4.0),
        ("same", 1, 2, 0.0, 0.0),
        ("gone", 1, 0, None, None),
    ]
    assert_same_rows(sample_distances(*sample_dfs, "x", ["g"]), expected)


def test_survival_curves_right_censor_retained_customers(spark):
    records = [
        ("a", "monthly", 9, "No"),
        ("a", "monthly", 1, "Yes"),
        ("b", "monthly", 2, "No"),
        ("c", "monthly", 3, "Yes"),
        ("d", "monthly", 4, "Yes"),
        ("e", None, 5, "No"),
        ("unlabelled", "monthly", 2, None),
        ("negative", "monthly", -1, "Yes"),
        (None, "monthly", 2, "Yes"),
    ]
    schema = (
        "row_id bigint, customer_id string, contract string, tenure int, churn string"
    )
    snapshot_df = create_local_df(
        spark, [(row_id, *record) for row_id, record in enumerate(records)], schema
    )
    monthly = [(1, 4, 1, 0.75), (2, 3, 0, 0.75), (3, 2, 1, 0.375), (4, 1, 1, 0.0)]
    assert_same_rows(
        survival_curves(snapshot_df),
        [*(("monthly", *step) for step in monthly), (None, 5, 1, 0, 1.0)],
    )
