"""Queries that evaluate registered models on labelled records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staywatch.layout import SUBSCRIBER
from staywatch.operators.metrics import classification_metrics, curve_points
from staywatch.operators.panel import ModelPanel
from staywatch.operators.split import TEST, TRAIN, exact_split
from staywatch.plans.run_curves import RunCurves
from staywatch.plans.training import backfill_metrics
from staywatch.queries.workspace import new_store
from staywatch.reports import model_quality, robustness
from staywatch.sources.scratch import materialize
from staywatch.sources.tables import Tables


def _training_records(tables: Tables) -> DataFrame:
    current_df = tables.snapshot("current")
    return exact_split(current_df, SUBSCRIBER.key).side(current_df, TRAIN)


def training_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the metrics that every run logs, for the latest model on the current training set."""
    tables = Tables(spark, folder)
    model = tables.latest_model()
    margins_df = materialize(
        model.score_usable(_training_records(tables)).select("margin", "churned")
    )
    return classification_metrics(margins_df, model.sigmoid)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the latest model's confusion matrix on the current training set."""
    tables = Tables(spark, folder)
    return model_quality.confusion_matrix(
        _training_records(tables), tables.latest_model()
    )


def roc_pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves on the current training set."""
    tables = Tables(spark, folder)
    return curve_points(tables.latest_model().score_usable(_training_records(tables)))


def log_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill train and test metrics for the latest version, then all versions, and return the tracking table."""
    tables = Tables(spark, folder)
    store = new_store(spark, tables.models)
    current_df = tables.snapshot("current")
    split = exact_split(current_df, SUBSCRIBER.key)
    for versions in (store.versions()[-1:], store.versions()):
        backfill_metrics(store, current_df, versions, split)
    metric_columns = col("name").alias("metric"), col("value").alias("metric_value")
    return store.tracking().select("model_version", "run_id", *metric_columns)


def log_run_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Log each version's confusion matrix and curves on the current training set by run, and return a summary."""
    tables = Tables(spark, folder)
    run_curves = RunCurves(new_store(spark, tables.models))
    run_curves.log_versions(_training_records(tables))
    return run_curves.summary()


def compare_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all model versions on the candidate snapshot to check whether the latest performs best."""
    tables = Tables(spark, folder)
    return model_quality.rank_versions(tables.snapshot("candidate"), tables.panel())


def version_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether each earlier version is significantly better or worse than the latest on the candidate snapshot."""
    tables = Tables(spark, folder)
    return model_quality.compare_to_champion(
        tables.snapshot("candidate"),
        tables.latest_model(),
        ModelPanel(tables.models[:-1]),
    )


def split_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Report train/test customer leakage in the current snapshot and the latest model's accuracy on the leaked rows."""
    tables = Tables(spark, folder)
    current_df = tables.snapshot("current")
    split = exact_split(current_df, SUBSCRIBER.key)
    return model_quality.split_leakage(
        split.side(current_df, TRAIN),
        split.side(current_df, TEST),
        tables.latest_model(),
    )


def accuracy_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the latest model's accuracy and churn recall per categorical feature value in the candidate snapshot."""
    tables = Tables(spark, folder)
    return model_quality.accuracy_by_segment(
        tables.snapshot("candidate"), tables.latest_model()
    )


def served_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each version's served predictions against the next label received for the customer."""
    tables = Tables(spark, folder)
    return model_quality.served_accuracy(
        tables.requests(), tables.feed(), tables.panel()
    )


def calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the latest model's probabilities with observed outcomes in the candidate snapshot, by probability bin."""
    tables = Tables(spark, folder)
    return model_quality.calibration_bands(
        tables.snapshot("candidate"), tables.latest_model()
    )


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the margin threshold that maximises churn F1 on the candidate snapshot for each version."""
    tables = Tables(spark, folder)
    return model_quality.best_thresholds(tables.snapshot("candidate"), tables.panel())


def approx_daily_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest every model version by computing approximate AUC for each feed date."""
    tables = Tables(spark, folder)
    return model_quality.daily_auc(tables.feed(), tables.panel())


def perturbation_robustness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure prediction flips and the drop in accuracy when each feature of the initial snapshot is perturbed."""
    tables = Tables(spark, folder)
    return robustness.flips_under_perturbation(
        tables.snapshot("initial"), tables.latest_model()
    )
