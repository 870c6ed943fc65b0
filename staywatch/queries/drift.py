"""Queries that measure score and feature drift."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staywatch.functions.numbers import finite_or_null
from staywatch.layout import SUBSCRIBER
from staywatch.operators.perturbation import perturb
from staywatch.operators.stability import sum_bin_metrics, compare_bins
from staywatch.plans.monitoring import (
    SUMMARY_SCHEMA,
    check_candidate,
    check_splits,
    initialise,
    record_check,
)
from staywatch.plans.preparation import write_splits
from staywatch.queries.workspace import new_store
from staywatch.reports import feature_drift, label_drift, robustness, score_drift
from staywatch.session import run_concurrently
from staywatch.sources.local import create_local_df
from staywatch.sources.scratch import scratch_path
from staywatch.sources.tables import Tables


def drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the initial and candidate snapshots for drift, using the current snapshot as the baseline."""
    tables = Tables(spark, folder)
    snapshot_names = ("initial", "candidate")
    store = new_store(spark, [tables.latest_model()])
    model = store.load()
    sources = (
        tables.path(f"subscribers_{name}") for name in ("current", *snapshot_names)
    )
    baseline, *candidates = run_concurrently(
        spark,
        *(
            partial(write_splits, spark, source, scratch_path(spark, "splits"))
            for source in sources
        ),
    )
    checks = run_concurrently(
        spark,
        *(
            partial(check_splits, model, baseline, candidate)
            for candidate in candidates
        ),
    )
    for name, check in zip(snapshot_names, checks):
        record_check(store, name, check)
    rows = [
        (name, model.version, *check.summary())
        for name, check in zip(snapshot_names, checks)
    ]
    return create_local_df(
        spark, rows, f"snapshot string, model_version bigint, {SUMMARY_SCHEMA}"
    )


def drift_drill(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether the monitor detects drift in a perturbed initial snapshot, with refitted and saved category codes."""
    tables = Tables(spark, folder)
    store = new_store(spark)
    initialise(store, tables.snapshot("current"), [tables.latest_model()])
    perturbed = store.add_dataset(perturb(tables.snapshot("initial"), SUBSCRIBER.key))
    rows = [
        (use_saved, *check_candidate(perturbed, store, saved_codes=use_saved).summary())
        for use_saved in (False, True)
    ]
    return create_local_df(spark, rows, f"saved_codes boolean, {SUMMARY_SCHEMA}")


def score_psi_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-bin PSI terms for the latest model's scores on the current and candidate snapshots."""
    return _score_bins(Tables(spark, folder)).dropna(subset="psi_term")


def _score_bins(tables: Tables) -> DataFrame:
    return score_drift.score_bins(
        tables.snapshot("current"), tables.snapshot("candidate"), tables.latest_model()
    )


def psi_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the per-bin score metrics to get both sample sizes, the smoothed proportion totals and the PSI."""
    return sum_bin_metrics(_score_bins(Tables(spark, folder))).withColumnRenamed(
        "psi_term", "psi"
    )


def score_psi_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Run the score drift check for each market."""
    tables = Tables(spark, folder)
    current_df = tables.snapshot("current")
    candidate_df = tables.snapshot("candidate")
    return score_drift.psi_by_segment(
        current_df, candidate_df, tables.latest_model(), "market"
    )


def score_psi_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute score PSI for each feed date against the current snapshot."""
    tables = Tables(spark, folder)
    return score_drift.psi_by_day(
        tables.snapshot("current"), tables.feed(), tables.latest_model()
    )


def psi_bootstrap_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bootstrap intervals for daily PSI to distinguish small-sample noise from real drift."""
    tables = Tables(spark, folder)
    return score_drift.psi_intervals_by_day(
        tables.snapshot("current"), tables.feed(), tables.latest_model()
    )


def replay_daily_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the daily drift check, resetting the baseline to each day that triggers an alert."""
    tables = Tables(spark, folder)
    return score_drift.replay_gate(
        tables.snapshot("current"), tables.feed(), tables.latest_model()
    )


def request_psi_by_caller(spark: SparkSession, folder: str) -> DataFrame:
    """Measure training-serving skew by model version and caller."""
    tables = Tables(spark, folder)
    return score_drift.psi_by_caller(
        tables.snapshot("current"), tables.requests(), tables.panel()
    )


def psi_saved_versus_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model version's score drift with saved and refitted category codes."""
    tables = Tables(spark, folder)
    current_df = tables.snapshot("current")
    candidate_df = tables.snapshot("candidate")
    return score_drift.saved_versus_refitted_codes(
        current_df, candidate_df, tables.panel()
    )


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of each day's request scores."""
    tables = Tables(spark, folder)
    return score_drift.score_quantiles_by_day(tables.requests(), tables.latest_model())


def accuracy_shortfall_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compare observed accuracy per feed date with the accuracy expected from the latest model's probabilities."""
    tables = Tables(spark, folder)
    return label_drift.accuracy_shortfall(tables.feed(), tables.latest_model())


def churn_shift_by_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose the candidate snapshot's churn rate change into customer mix and rate effects."""
    tables = Tables(spark, folder)
    return label_drift.decompose_churn_shift(
        tables.snapshot("current"), tables.snapshot("candidate")
    )


def numeric_feature_psi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PSI for each numeric feature between the current and candidate snapshots."""
    tables = Tables(spark, folder)
    return feature_drift.numeric_psi(
        tables.snapshot("current"), tables.snapshot("candidate")
    )


def numeric_feature_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute KS and Wasserstein distances per numeric feature between the current and candidate snapshots."""
    tables = Tables(spark, folder)
    current_df = tables.snapshot("current")
    candidate_df = tables.snapshot("candidate")
    return feature_drift.numeric_distances(
        current_df, candidate_df, SUBSCRIBER.numeric_features
    )


def approx_quantile_psi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PSI for each numeric feature, using the current snapshot's deciles as bin edges."""
    tables = Tables(spark, folder)
    current_df = tables.snapshot("current")
    candidate_df = tables.snapshot("candidate")
    return feature_drift.quantile_psi(
        current_df, candidate_df, SUBSCRIBER.numeric_features
    )


def category_feature_psi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PSI for each categorical feature and the label."""
    tables = Tables(spark, folder)
    columns = [*SUBSCRIBER.text_features, SUBSCRIBER.label]
    return feature_drift.category_psi(
        tables.snapshot("current"), tables.snapshot("candidate"), columns
    )


def margin_shift_by_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's contribution to the shift in the latest model's mean margin, to explain a drift alert."""
    tables = Tables(spark, folder)
    return feature_drift.margin_shifts(
        tables.snapshot("current"), tables.snapshot("candidate"), tables.latest_model()
    )


def drift_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well a classifier separates candidate from current rows, to detect drift that scores can miss."""
    tables = Tables(spark, folder)
    current_df = tables.snapshot("current")
    candidate_df = tables.snapshot("candidate")
    return feature_drift.detect_drift_with_classifier(
        current_df, candidate_df, tables.latest_model().encoder
    )


def drift_sensitivity_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how large a shift in tenure must be to trigger a drift alert."""
    tables = Tables(spark, folder)
    return robustness.gate_sensitivity(
        tables.snapshot("current"), tables.latest_model()
    )


def order_value_psi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-bin PSI terms on raw order values, without a model: before 1998 versus 1998 onward."""
    orders_df = (
        Tables(spark, folder)
        .read("orders")
        .withColumn("price", finite_or_null(col("o_totalprice")))
    )
    is_recent = col("o_orderdate") >= "1998-01-01"
    bins_df = compare_bins(
        orders_df.filter(~is_recent), orders_df.filter(is_recent), "price"
    )
    return bins_df.dropna(subset="psi_term").drop("lower_edge", "upper_edge")
