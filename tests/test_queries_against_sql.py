"""Compare each query that has a SQL equivalent with its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from staywatch.queries import (
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.builders import write_edge_case_tables
from tests.comparison import assert_matches_sql

QUERY_SQL = {
    ingestion.stage_export: ingestion_sql.STAGED_RECORDS,
    ingestion.infer_export_types: ingestion_sql.EXPORT_TYPES,
    ingestion.export_csv: ingestion_sql.RECORDS_AS_EXPORTED,
    ingestion.merge_feed_into_snapshot: ingestion_sql.MERGED_CUSTOMERS,
    ingestion.promote_candidate: ingestion_sql.PROMOTED_RECORDS,
    ingestion.validate_snapshots: ingestion_sql.RULE_FAILURES,
    ingestion.numeric_profile: ingestion_sql.NUMERIC_PROFILE,
    ingestion.snapshot_diff: ingestion_sql.CUSTOMER_CHANGES,
    preparation.prepare_current: preparation_sql.ENCODED_CURRENT,
    preparation.prepare_candidate: preparation_sql.ENCODED_CANDIDATE,
    preparation.prepare_fractional: preparation_sql.FRACTIONALLY_ENCODED,
    preparation.prepare_with_saved_codes: preparation_sql.ENCODED_WITH_SAVED_CODES,
    preparation.category_dictionary: preparation_sql.CATEGORY_CODES,
    preparation.code_shift_report: preparation_sql.CODE_SHIFTS,
    preparation.unseen_category_rates: preparation_sql.UNSEEN_CATEGORIES,
    preparation.split_and_write: preparation_sql.SPLIT_CURRENT,
    preparation.perturb_table: preparation_sql.PERTURBED_RECORDS,
    training.evaluate_and_register: training_sql.REGISTRY_AFTER_EVALUATION,
    scoring.score_batch: scoring_sql.CANDIDATE_SCORES,
    scoring.rank_scores: scoring_sql.RISK_RANKING,
    scoring.prediction_flips: scoring_sql.FLIPPED_PREDICTIONS,
    scoring.gains_by_decile: scoring_sql.DECILE_GAINS,
    scoring.top_risk_by_market: scoring_sql.CALL_LISTS,
    scoring.revenue_at_risk: scoring_sql.REVENUE_AT_RISK,
    scoring.score_reasons: scoring_sql.CHURN_REASONS,
    scoring.survival_by_contract: scoring_sql.SURVIVAL_CURVES,
    evaluation.training_metrics: evaluation_sql.TRAINING_METRICS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.roc_pr_curve: evaluation_sql.CURVE_POINTS,
    evaluation.log_run_curves: evaluation_sql.CURVE_SUMMARIES,
    evaluation.log_run_metrics: evaluation_sql.LOGGED_METRICS,
    evaluation.compare_model_versions: evaluation_sql.VERSION_RANKING,
    evaluation.version_significance: evaluation_sql.VERSIONS_AGAINST_LATEST,
    evaluation.split_leakage: evaluation_sql.SPLIT_LEAKAGE,
    evaluation.accuracy_by_segment: evaluation_sql.SEGMENT_ACCURACY,
    evaluation.served_accuracy: evaluation_sql.SERVED_ACCURACY,
    evaluation.calibration_table: evaluation_sql.CALIBRATION_BANDS,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLDS,
    evaluation.perturbation_robustness: evaluation_sql.FLIPS_UNDER_PERTURBATION,
    drift.drift_check: drift_sql.GATE_DECISIONS,
    drift.drift_drill: drift_sql.DRILL_DECISIONS,
    drift.psi_totals: drift_sql.SCORE_BIN_TOTALS,
    drift.score_psi_bins: drift_sql.SCORE_BINS,
    drift.score_psi_by_market: drift_sql.MARKET_DRIFT,
    drift.score_psi_by_day: drift_sql.DAILY_FEED_DRIFT,
    drift.request_psi_by_caller: drift_sql.CALLER_DRIFT,
    drift.psi_saved_versus_refit: drift_sql.SAVED_AND_REFITTED_DRIFT,
    drift.numeric_feature_psi: drift_sql.NUMERIC_FEATURE_DRIFT,
    drift.numeric_feature_distances: drift_sql.NUMERIC_FEATURE_DISTANCES,
    drift.category_feature_psi: drift_sql.CATEGORY_DRIFT,
    drift.margin_shift_by_feature: drift_sql.MARGIN_SHIFTS,
    drift.accuracy_shortfall_by_day: drift_sql.DAILY_ACCURACY_SHORTFALL,
    drift.churn_shift_by_feature: drift_sql.CHURN_SHIFTS,
    drift.drift_sensitivity_sweep: drift_sql.GATE_SENSITIVITY,
    drift.order_value_psi: drift_sql.ORDER_VALUE_BINS,
    streams.serve_requests: streams_sql.ANSWERS,
    streams.serve_requests_refresh: streams_sql.ANSWERS_AS_OF_ARRIVAL,
    streams.serve_payloads: streams_sql.PAYLOAD_ANSWERS,
    streams.stream_stage_exports: streams_sql.FILE_LINE_COUNTS,
    streams.stream_daily_drift: streams_sql.DAILY_REQUEST_DRIFT,
    streams.stream_hourly_predictions: streams_sql.HOURLY_PREDICTIONS,
    streams.stream_latest_risk: streams_sql.LATEST_RISKS,
    streams.stream_daily_accuracy: streams_sql.DAILY_ACCURACY,
}

_OTHER_DATA_TABLES = [
    "subscribers_initial",
    "daily_feed",
    "score_requests",
    "request_payloads",
    "export_lines",
    "orders",
]
EMPTY_TABLES_BY_SCENARIO = {
    "awkward": [],
    "no baseline": ["subscribers_current"],
    "no rows": ["subscribers_current", "subscribers_candidate", *_OTHER_DATA_TABLES],
}


def _generate_cases():
    for query, sql in QUERY_SQL.items():
        has_baseline = "subscribers_current" in sql and "psi" in sql
        for scenario in [
            "sample",
            "awkward",
            "no rows",
            *["no baseline"] * has_baseline,
        ]:
            yield pytest.param(query, scenario, id=f"{query.__name__}, {scenario}")


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory):
    """Run the selected cases concurrently, since each query uses only one core on tables this small."""
    root = tmp_path_factory.mktemp("tables")
    data_dirs = {
        name: write_edge_case_tables(root / name, empty)
        for name, empty in EMPTY_TABLES_BY_SCENARIO.items()
    }
    data_dirs["sample"] = str(data_root / "sf0.01")

    def compare(query, tables):
        assert_matches_sql(
            query(spark, data_dirs[tables]), QUERY_SQL[query], data_dirs[tables]
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "tables"), list(_generate_cases()))
def test_query_matches_reference_sql(request, comparisons, query, tables):
    comparisons[request.node.name].result()
