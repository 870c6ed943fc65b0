"""Check the error bounds of approximate, randomized and training queries against exact results computed outside Spark."""

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from staywatch.errors import TrainingError
from staywatch.queries import (
    drift,
    drift_sql,
    evaluation,
    ingestion,
    ingestion_sql,
    preparation,
    training,
)
from staywatch.queries import shared_sql as sql
from staywatch.reports import score_drift
from tests import brute_force
from tests.builders import write_edge_case_tables
from tests.comparison import assert_matches_sql, assert_same_rows, connect

ENCODED_COLUMNS = [f"x_{name}" for name in sql.FEATURES]
FITTING_QUERIES = [
    training.replay_monitor_with_retraining,
    drift.drift_classifier,
    training.train_linear_svm,
    training.svm_iteration_sweep,
    training.calibrate_out_of_fold,
    training.retrain_model,
    training.monitor_and_retrain,
    training.tune_svm_cost,
    training.train_per_market,
    training.recalibrate_sigmoid,
    training.retrain_gain,
]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return write_edge_case_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="module")
def result_of(spark, folder):
    """Start the training queries concurrently ahead of their tests, since each uses only one core on small tables."""
    pool = ThreadPoolExecutor(max_workers=3)
    futures = {query: pool.submit(query, spark, folder) for query in FITTING_QUERIES}
    yield lambda query: (
        query(spark, folder) if futures[query].cancel() else futures[query].result()
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def fetch(folder):
    with connect(folder) as connection:
        yield lambda columns, source: connection.execute(
            f"SELECT {columns} FROM {source}"
        ).df()


@pytest.fixture
def examples(fetch):
    def load_split(table, split):
        """Return the split's usable rows sorted by row_id, their features (encoding fitted on ``table``) and labels."""
        source = f"{sql.with_refitted_codes(sql.with_split(table))} WHERE {sql.USABLE} AND split = '{split}' ORDER BY row_id"
        records = fetch("*", source)
        return (
            records,
            records[ENCODED_COLUMNS].to_numpy(float),
            (records.churn == "Yes").to_numpy(),
        )

    return load_split


def assert_near_optimal_accuracy(accuracy, examples, table):
    weights, intercept, _ = brute_force.fit_reference_svm(*examples(table, "train")[1:])
    _, x, churned = examples(table, "test")
    assert accuracy == pytest.approx(
        np.mean((x @ weights + intercept > 0) == churned), abs=0.02 + len(x) ** -0.5
    )


def assert_is_quantile(value, values, level):
    tolerance = 1e-12
    assert (values <= value + tolerance).sum() >= (level - 0.001) * len(values) - 1
    assert (values < value - tolerance).sum() <= (level + 0.001) * len(values) + 1


def test_approx_distinct_counts_are_within_tolerance(spark, folder, fetch):
    rows = ingestion.approx_distinct_values(spark, folder).collect()
    assert len(rows) == 35
    for row in rows:
        non_null, distinct = fetch(
            f"count({row.column_name}), count(DISTINCT {row.column_name})",
            row.table_name,
        ).iloc[0]
        assert row.filled_rows == non_null and row.distinct_values == pytest.approx(
            distinct, rel=0.05
        )


def test_growing_feed_split_keeps_test_fraction_overall_and_per_day(
    spark, folder, fetch
):
    rows = preparation.split_growing_feed(spark, folder).toPandas()
    assert sorted(rows.row_id) == sorted(fetch("DISTINCT row_id", "daily_feed").row_id)
    for splits in [
        rows.split,
        *(day_splits for _, day_splits in rows.groupby("feed_date").split),
    ]:
        assert (
            abs((splits == "test").sum() - 0.2 * len(splits))
            <= 2 * math.sqrt(len(splits)) + 1
        )


def test_biased_perturbation_matches_expected_distributions(spark, folder, fetch):
    perturbed_df = preparation.perturb_features_biased(spark, folder)
    unchanged_columns = ["row_id", "customer_id", "support_calls", "churn"]
    assert_matches_sql(
        perturbed_df.select(*unchanged_columns),
        f"SELECT {', '.join(unchanged_columns)} FROM subscribers_initial",
        folder,
    )
    after = perturbed_df.orderBy("row_id").toPandas()
    for name in ("monthly_charges", "total_charges"):
        before = fetch(
            f"{sql.finite_double_sql(name)} AS x", "subscribers_initial ORDER BY row_id"
        ).x
        scaled_deltas = (after[name] - before)[before >= 0] / (0.1 * before.mean())
        assert scaled_deltas.between(0, 2.001).all()
        assert scaled_deltas.mean() == pytest.approx(
            0.3, abs=5 * math.sqrt(0.31 / len(scaled_deltas))
        )
    before = fetch("*", "subscribers_initial ORDER BY row_id")
    tenure_deltas = (after.tenure - before.tenure.astype(float))[
        before.tenure.astype(float) >= 0
    ]
    assert tenure_deltas.between(0, 19).all()
    assert tenure_deltas.mean() == pytest.approx(
        0.3 * 9.5, abs=5 * math.sqrt(29 / len(tenure_deltas))
    )
    for name in sql.TEXT_FEATURES:
        categories = set(before[name].dropna())
        is_null = before[name].isna()
        change_probs = np.where(is_null, 0.3, 0.3 * (1 - 1 / len(categories)))
        is_changed = (after[name] != before[name]) & ~(is_null & after[name].isna())
        assert set(after[name][is_changed]) <= categories
        assert is_changed.mean() == pytest.approx(
            change_probs.mean(), abs=5 * math.sqrt(0.21 / len(is_changed))
        )


def test_approx_daily_auc_is_within_tolerance(spark, folder, fetch):
    group_keys = ["model_version", "feed_date"]
    scored_sql = sql.scored(sql.DISTINCT_FEED, sql.USABLE, sql.ALL_MODELS)
    exact = fetch("*", sql.auc(scored_sql, ", ".join(group_keys))).sort_values(
        group_keys
    )
    metric_columns = ["row_count", "churners", "roc_auc"]
    estimated = (
        evaluation.approx_daily_auc(spark, folder).toPandas().sort_values(group_keys)
    )
    np.testing.assert_allclose(
        estimated[metric_columns], exact[metric_columns], rtol=0, atol=0.005
    )


def test_approx_score_quantiles_are_within_tolerance(spark, folder, fetch):
    scores = fetch(
        "received_at::DATE::VARCHAR AS day, p_stay",
        sql.scored(sql.DISTINCT_REQUESTS, sql.COMPLETE),
    )
    rows = drift.approx_score_quantiles(spark, folder).collect()
    assert len(rows) == 7 * scores.day.nunique()
    for row in rows:
        values = scores.p_stay[scores.day == str(row.request_date)]
        assert row.requests == len(values)
        assert_is_quantile(row.p_stay, values, row.percent_level / 100)


def test_approx_quantile_psi_uses_baseline_decile_bins(spark, folder, fetch):
    rows = drift.approx_quantile_psi(spark, folder).toPandas().sort_values("bin_no")
    for name in sql.NUMERIC_FEATURES:
        bins = rows[rows.feature == name]
        *edges, last_edge = bins.upper_edge
        samples = [
            fetch(
                f"{sql.finite_double_sql(name)} AS x", f"subscribers_{snapshot}"
            ).x.dropna()
            for snapshot in sql.SNAPSHOTS[1:]
        ]
        for decile, edge in enumerate(edges, 1):
            assert_is_quantile(edge, samples[0], decile / 10)
        counts = [
            np.bincount(np.searchsorted(edges, sample), minlength=10).tolist()
            for sample in samples
        ]
        assert [
            list(bins.baseline_rows),
            list(bins.candidate_rows),
        ] == counts and math.isnan(last_edge)
        assert bins.psi_term.sum() == pytest.approx(
            brute_force.psi_of_histograms(*counts)
        )


@pytest.fixture
def daily_scores(fetch):
    """Return the current snapshot's scores and a mapping of feed date to scores, in date order."""
    scores_by_day = (
        fetch("feed_date, p_stay", sql.scored(sql.DISTINCT_FEED, sql.COMPLETE))
        .groupby("feed_date")
        .p_stay
    )
    baseline = fetch("p_stay", sql.scored("subscribers_current", sql.COMPLETE)).p_stay
    return list(baseline), {day.date(): list(scores) for day, scores in scores_by_day}


@pytest.mark.parametrize("days_per_pass", [score_drift.REPLAYED_DAYS_PER_PASS, 4])
def test_daily_gate_replay_matches_brute_force(
    spark, folder, daily_scores, monkeypatch, days_per_pass
):
    monkeypatch.setattr(score_drift, "REPLAYED_DAYS_PER_PASS", days_per_pass)
    (baseline, scores_by_day), baseline_date, expected = daily_scores, None, []
    for day, scores in scores_by_day.items():
        psi = brute_force.psi(baseline, scores)
        expected.append(
            (day, baseline_date, len(baseline), len(scores), psi, psi > 0.1)
        )
        if psi > 0.1:
            baseline, baseline_date = scores, day
    assert baseline_date is not None
    assert_same_rows(drift.replay_daily_gate(spark, folder), expected)


def test_psi_bootstrap_intervals_are_deterministic_and_match_reference(
    spark, folder, daily_scores
):
    intervals_df = drift.psi_bootstrap_interval(spark, folder)
    rows, (baseline, scores_by_day), rng = (
        sorted(intervals_df.collect()),
        daily_scores,
        np.random.default_rng(0),
    )
    assert [row.feed_date for row in rows] == list(scores_by_day) and sorted(
        intervals_df.collect()
    ) == rows
    for row in rows[::4]:
        samples = [
            np.repeat(range(10), counts)
            for counts in brute_force.pooled_histograms(
                baseline, scores_by_day[row.feed_date]
            )
        ]
        resamples = (
            [
                np.bincount(rng.choice(sample, len(sample)), minlength=10)
                for sample in samples
            ]
            for _ in range(1000)
        )
        bounds = np.percentile(
            [brute_force.psi_of_histograms(*counts) for counts in resamples],
            [1, 10, 90, 99],
        )
        assert (
            bounds[0] <= row.psi_low <= bounds[1]
            and bounds[2] <= row.psi_high <= bounds[3]
        )
        assert row.psi == pytest.approx(
            brute_force.psi(baseline, scores_by_day[row.feed_date])
        )


def test_drift_classifier_auc_is_near_reference(result_of, fetch):
    encoded_sql = sql.with_saved_codes(sql.with_split("subscribers_@"))
    union_sql = sql.union_all_sql(
        f"SELECT '@' AS snapshot, * FROM {encoded_sql}", ["current", "candidate"]
    )
    rows = fetch(
        ", ".join(["snapshot", "row_id", "split", *ENCODED_COLUMNS]),
        f"({union_sql}) WHERE {sql.COMPLETE}",
    )
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    targets = (train.snapshot == "candidate").to_numpy(float)
    weights = brute_force.fit_reference_logistic(
        train[ENCODED_COLUMNS].to_numpy(float), targets
    )
    reference_auc = brute_force.roc_auc(
        test[ENCODED_COLUMNS].to_numpy(float) @ weights[:-1],
        test.snapshot == "candidate",
    )
    actual = result_of(drift.drift_classifier).toPandas()
    assert sorted(zip(actual.snapshot, actual.row_id)) == sorted(
        zip(test.snapshot, test.row_id)
    )
    (auc,) = set(actual.roc_auc)
    assert auc == pytest.approx(
        brute_force.roc_auc(actual.p_candidate, actual.snapshot == "candidate")
    )
    assert auc >= reference_auc - 0.02


def test_linear_svm_objective_is_near_optimal(result_of, examples):
    _, x, churned = examples("subscribers_current", "train")
    rows_by_term = {
        row.term: row for row in result_of(training.train_linear_svm).collect()
    }
    weights = [rows_by_term[name].weight for name in sql.FEATURES]
    objective = brute_force.svm_objective(
        x, churned, weights, rows_by_term["intercept"].weight
    )
    assert_same_rows(
        [row[2:] for row in rows_by_term.values()], [(len(x), objective)] * 11
    )
    assert objective <= 1.02 * brute_force.fit_reference_svm(x, churned)[2]


def test_svm_iteration_sweep_converges_to_optimum(result_of, examples):
    (_, x, churned), (_, test_x, test_churned) = (
        examples("subscribers_current", split) for split in ("train", "test")
    )
    rows = sorted(result_of(training.svm_iteration_sweep).collect())
    for row in rows:
        assert (row.training_rows, row.test_rows) == (len(x), len(test_x))
        assert row.objective == pytest.approx(
            brute_force.svm_objective(x, churned, row.weights, row.intercept)
        )
        assert row.test_accuracy == pytest.approx(
            np.mean((test_x @ row.weights + row.intercept > 0) == test_churned)
        )
    assert rows[0].objective >= rows[1].objective >= rows[2].objective
    assert rows[2].objective <= 1.001 * brute_force.fit_reference_svm(x, churned)[2]


def test_out_of_fold_calibration_matches_reference(result_of, examples):
    expected, _, churned = examples("subscribers_current", "train")
    rows = result_of(training.calibrate_out_of_fold).orderBy("row_id").toPandas()
    assert list(rows.row_id) == list(expected.row_id) and list(rows.churn) == list(
        expected.churn
    )
    assert all(
        abs((rows.fold_no == fold).sum() - len(rows) / 5) <= 2 * math.sqrt(len(rows))
        for fold in range(1, 6)
    )
    a, b = brute_force.fit_reference_logistic(
        rows[["margin"]].to_numpy(), brute_force.platt_churn_targets(churned)
    )
    assert_same_rows(
        set(zip(rows.sigmoid_a, rows.sigmoid_b)), [(float(a), float(b))], tolerance=1e-6
    )
    np.testing.assert_allclose(
        rows.p_stay, 1 / (1 + np.exp(a * rows.margin + b)), atol=1e-6
    )


def test_svm_cost_tuning_selects_best_cross_validation_accuracy(result_of, examples):
    _, x, churned = examples("subscribers_current", "train")
    folds = np.arange(len(x)) % 5
    rows = sorted(result_of(training.tune_svm_cost).collect())
    assert [row[:2] for row in rows] == [
        (exponent, len(x)) for exponent in (-2, -1, 0, 1)
    ]
    assert [row for row in rows if row.chosen] == [
        max(rows, key=lambda row: row.cv_accuracy)
    ]
    for row in rows:
        correct = 0
        for held_out in (folds == fold for fold in range(5)):
            weights, intercept, _ = brute_force.fit_reference_svm(
                x[~held_out], churned[~held_out], 10.0**row.cost_exponent
            )
            correct += ((x @ weights + intercept > 0) == churned)[held_out].sum()
        assert row.cv_accuracy == pytest.approx(
            correct / len(x), abs=0.02 + len(x) ** -0.5
        )


def test_trains_near_optimal_model_for_each_eligible_market(result_of, examples):
    records, x, churned = examples("subscribers_current", "train")
    market_masks = {
        market: np.array([value == market for value in records.market])
        for market in set(records.market)
    }
    eligible = {
        market
        for market, mask in market_masks.items()
        if mask.sum() >= 30 and len(set(churned[mask])) == 2
    }
    rows = result_of(training.train_per_market).collect()
    assert {row.market for row in rows} == eligible and len(rows) == len(eligible) > 0
    for row in rows:
        market_data = x[market_masks[row.market], 1:], churned[market_masks[row.market]]
        assert (row.training_rows, row.churners) == (
            len(market_data[1]),
            market_data[1].sum(),
        )
        assert row.objective == pytest.approx(
            brute_force.svm_objective(*market_data, row.weights, row.intercept)
        )
        assert (
            row.objective
            <= brute_force.fit_reference_svm(*market_data)[2]
            + 1
            + 0.01 * row.training_rows
        )


def test_sigmoid_recalibration_matches_reference(result_of, fetch):
    scored_sql = sql.scored("subscribers_candidate", sql.USABLE, sql.ALL_MODELS)
    expected = []
    for version, rows in fetch(
        "model_version, churn, margin, sigmoid_a, sigmoid_b", scored_sql
    ).groupby("model_version"):
        targets = brute_force.platt_churn_targets((rows.churn == "Yes").to_numpy())
        a, b = brute_force.fit_reference_logistic(
            rows[["margin"]].to_numpy(), targets
        ).tolist()
        log_odds = rows.sigmoid_a * rows.margin + rows.sigmoid_b, a * rows.margin + b
        expected.append(
            (
                version,
                len(rows),
                a,
                b,
                *(brute_force.cross_entropy(logits, targets) for logits in log_odds),
            )
        )
    assert_same_rows(result_of(training.recalibrate_sigmoid), expected, tolerance=1e-7)


def test_retrain_gain_reports_live_and_retrained_accuracy(result_of, folder, examples):
    result_df = result_of(training.retrain_gain)
    scored_sql = sql.scored(
        sql.with_split("subscribers_candidate"), f"split = 'test' AND {sql.USABLE}"
    )
    metrics_sql = (
        "margin AS live_margin, avg((prediction = churn)::INT) OVER () AS live_accuracy"
    )
    live_model_sql = f"SELECT row_id, churn, {metrics_sql} FROM {scored_sql}"
    assert_matches_sql(
        result_df.drop("new_margin", "new_accuracy"), live_model_sql, folder
    )
    rows = result_df.toPandas()
    assert set(rows.new_accuracy) == {
        ((rows.new_margin > 0) == (rows.churn == "Yes")).mean()
    }
    assert_near_optimal_accuracy(
        rows.new_accuracy[0], examples, "subscribers_candidate"
    )


def test_retraining_from_export_produces_near_optimal_next_version(
    result_of, fetch, examples
):
    staged_sql = f"({ingestion_sql.STAGED_RECORDS})"
    expected, x, _ = examples(staged_sql, "test")
    rows = result_of(training.retrain_model).orderBy("row_id").toPandas()
    assert list(rows.row_id) == list(expected.row_id) and list(rows.churn) == list(
        expected.churn
    )
    assert set(rows.model_version) == {
        fetch("model_version", "model_versions").model_version.max() + 1
    }
    design_matrix = np.c_[x, np.ones(len(x))]
    np.testing.assert_allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, rows.margin)[0],
        rows.margin,
        atol=1e-8,
    )
    assert set(rows.test_accuracy) == {(rows.prediction == rows.churn).mean()}
    assert_near_optimal_accuracy(rows.test_accuracy[0], examples, staged_sql)


def test_monitor_retrains_on_first_run_and_finds_no_drift_on_second(
    result_of, fetch, examples
):
    decision = fetch(
        "*", f"({drift_sql.GATE_DECISIONS}) WHERE snapshot = 'candidate'"
    ).to_dict("records")[0]
    state = decision["model_version"] + 1, len(fetch("row_id", "subscribers_candidate"))
    first_run, second_run = sorted(result_of(training.monitor_and_retrain).collect())
    assert_same_rows(
        [first_run[:-1]],
        [
            (
                1,
                decision["baseline_rows"],
                decision["candidate_rows"],
                decision["psi"],
                True,
                *state,
            )
        ],
    )
    assert second_run == (
        2,
        decision["candidate_rows"],
        decision["candidate_rows"],
        0.0,
        False,
        *state,
        None,
    )
    assert_near_optimal_accuracy(
        first_run.test_accuracy, examples, "subscribers_candidate"
    )


def test_monitor_backfill_checks_every_day_and_publishes_one_version_per_retrain(
    result_of, fetch
):
    history = sorted(result_of(training.replay_monitor_with_retraining).collect())
    days = fetch(
        "feed_date, count(DISTINCT row_id) AS size",
        "daily_feed GROUP BY ALL ORDER BY ALL",
    )
    assert [(row.feed_date, row.delivered_rows) for row in history] == list(
        zip(days.feed_date.dt.date, days["size"])
    )
    assert any(row.action == "retrained" for row in history)
    for row in history:
        assert row.drifted == (row.psi > 0.1) == (row.action in ("retrained", "unfit"))
        assert row.live_version == row.checked_version + (row.action == "retrained")
    for previous, current in zip(history, history[1:]):
        was_retrained = previous.action == "retrained"
        assert current.checked_version == previous.live_version
        assert current.baseline_rows == (
            previous.candidate_rows if was_retrained else previous.baseline_rows
        )


def test_empty_baseline_produces_no_psi_and_no_model(spark, tmp_path):
    folder = write_edge_case_tables(tmp_path, empty=["subscribers_current"])
    replay_df = drift.replay_daily_gate(spark, folder).drop("feed_date", "day_rows")
    assert set(replay_df.collect()) == {(None, 0, None, False)}
    assert {
        row[2:] for row in drift.psi_bootstrap_interval(spark, folder).collect()
    } == {(None, None, None)}
    assert {
        (row.psi, row.drifted)
        for row in training.monitor_and_retrain(spark, folder).collect()
    } == {(None, False)}
    assert (
        drift.approx_quantile_psi(spark, folder).isEmpty()
        and training.train_per_market(spark, folder).isEmpty()
    )
    for query in (drift.drift_classifier, training.train_linear_svm):
        with pytest.raises(TrainingError):
            query(spark, folder)
