"""Model training queries, from single experiments to the full monitoring and retraining cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staywatch.layout import SUBSCRIBER
from staywatch.operators.split import TEST, exact_split
from staywatch.plans import monitoring, training
from staywatch.plans.catch_up import FeedMonitor
from staywatch.plans.preparation import write_splits
from staywatch.queries.workspace import new_store
from staywatch.reports import model_quality
from staywatch.reports.experiments import Experiments
from staywatch.sources.local import create_local_df
from staywatch.sources.scratch import scratch_path
from staywatch.sources.tables import Tables


def retrain_model(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain from the raw export, then score the test set with the model reloaded from the store."""
    tables = Tables(spark, folder)
    store = new_store(spark, tables.models)
    version = training.retrain_from(spark, tables.path("export_lines"), store.path)
    model = store.load()
    return model.score_usable(store.current().test_records(model.layout)).select(
        SUBSCRIBER.key,
        SUBSCRIBER.label,
        model.version_column(),
        "margin",
        "prediction",
        "p_stay",
        lit(store.registration(version).test_accuracy)
        .cast("double")
        .alias("test_accuracy"),
    )


def monitor_and_retrain(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily drift monitor twice on the candidate; if the first run retrains, the second is a no-op."""
    tables = Tables(spark, folder)
    store = new_store(spark)
    monitoring.initialise(store, tables.snapshot("current"), tables.models)
    runs = []
    for run_no in (1, 2):
        result = monitoring.monitor_from(
            spark, tables.path("subscribers_candidate"), store.path
        )
        registration = store.registration()
        test_accuracy = registration.test_accuracy if result.check.drifted else None
        runs.append(
            (
                run_no,
                *result.check.summary(),
                registration.version,
                store.current().row_count,
                test_accuracy,
            )
        )
    base_schema = f"run_no int, {monitoring.SUMMARY_SCHEMA}"
    return create_local_df(
        spark,
        runs,
        f"{base_schema}, live_version bigint, current_rows bigint, test_accuracy double",
    )


def replay_monitor_with_retraining(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the full feed and return the monitor's decisions, publishing a new model on each drift alert."""
    tables = Tables(spark, folder)
    store = new_store(spark)
    monitoring.initialise(store, tables.snapshot("current"), tables.models)
    return FeedMonitor(store).catch_up(tables.feed())


def evaluate_and_register(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the latest run on the current test set, register it and return the model registry."""
    tables = Tables(spark, folder)
    model = tables.latest_model()
    records = tables.snapshot("current")
    store = new_store(spark, tables.models[:-1])
    store.save_run(model)
    training.evaluate_and_register(
        store, model.run_id, exact_split(records, SUBSCRIBER.key).side(records, TEST)
    )
    return store.registry().drop("registered_at")


def train_linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Train a linear SVM on the current snapshot, log and save it, and return its weights and objective value."""
    table = write_splits(
        spark,
        Tables(spark, folder).path("subscribers_current"),
        scratch_path(spark, "splits"),
    )
    run = training.train_run(table, new_store(spark))
    coefficients = {**run.model.linear.weights, "intercept": run.model.linear.intercept}
    rows = [
        (term, weight, run.training_rows, run.objective)
        for term, weight in coefficients.items()
    ]
    return create_local_df(
        spark,
        rows,
        "term string, weight double, training_rows bigint, objective double",
    )


def calibrate_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute out-of-fold margins on the current training set and fit a sigmoid to calibrate them as probabilities."""
    return Experiments(Tables(spark, folder).snapshot("current")).out_of_fold_scores()


def svm_iteration_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the objective value and test accuracy at 10, 30 and 100 iterations."""
    return Experiments(Tables(spark, folder).snapshot("current")).iteration_sweep()


def tune_svm_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the SVM cost parameter with five-fold cross-validation."""
    return Experiments(Tables(spark, folder).snapshot("current")).cost_search()


def train_per_market(spark: SparkSession, folder: str) -> DataFrame:
    """Train a separate model for each market with enough data."""
    return Experiments(Tables(spark, folder).snapshot("current")).fit_per_segment(
        "market"
    )


def retrain_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the live model with a retrained model on the candidate's test set."""
    tables = Tables(spark, folder)
    return Experiments(tables.snapshot("candidate")).against_live_model(
        tables.latest_model()
    )


def recalibrate_sigmoid(spark: SparkSession, folder: str) -> DataFrame:
    """Refit each model version's sigmoid on the candidate's labels, as a cheaper alternative to retraining."""
    tables = Tables(spark, folder)
    return model_quality.recalibration(tables.snapshot("candidate"), tables.panel())
