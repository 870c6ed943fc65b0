"""Ingestion and export queries for CSV files, daily feeds and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywatch.layout import SUBSCRIBER
from staywatch.operators.export_lines import infer_types
from staywatch.plans.feed_merge import merge_feed
from staywatch.plans.staging import stage_lines
from staywatch.plans.validation import validate
from staywatch.queries.workspace import new_store
from staywatch.reports import data_quality
from staywatch.session import run_concurrently
from staywatch.sources.csv_files import read_csv, write_csv
from staywatch.sources.scratch import scratch_path
from staywatch.sources.tables import Tables


def stage_export(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw CSV export into a typed table and quarantine malformed lines."""
    lines = Tables(spark, folder).export_lines()
    return stage_lines(
        lines, scratch_path(spark, "staged"), scratch_path(spark, "quarantine")
    )


def infer_export_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer column types per export file to find files where a numeric column would be read as a string."""
    return infer_types(Tables(spark, folder).export_lines(), SUBSCRIBER.columns)


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current snapshot to CSV and read it back."""
    snapshot = Tables(spark, folder).snapshot("current")
    output_path = scratch_path(spark, "csv")
    write_csv(snapshot, output_path)
    return read_csv(spark, output_path, snapshot.schema, multi_line=True)


def merge_feed_into_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the daily feed into the current snapshot and return the latest record for each customer."""
    tables = Tables(spark, folder)
    return merge_feed(
        tables.snapshot("current"), tables.feed(), scratch_path(spark, "customers")
    ).read()


def promote_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Promote the candidate snapshot over the current one, then read back the store's current dataset."""
    tables = Tables(spark, folder)
    store = new_store(spark)
    current, candidate = run_concurrently(
        spark,
        lambda: store.add_dataset(tables.snapshot("current")),
        lambda: store.add_dataset(tables.snapshot("candidate")),
    )
    store.promote(current)
    store.promote(candidate)
    return store.current().records()


def validate_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Count validation failures per snapshot and rule, and record the failing rows in a table."""
    return validate(Tables(spark, folder).snapshots(), scratch_path(spark, "failures"))


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the missing count, mean and range of each numeric feature in the three snapshots."""
    return data_quality.numeric_profile(Tables(spark, folder).snapshots())


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of each text column to detect free text before categorical encoding."""
    tables = Tables(spark, folder)
    dfs_by_name = {
        f"subscribers_{name}": snapshot for name, snapshot in tables.snapshots().items()
    }
    dfs_by_name |= {"daily_feed": tables.feed(), "score_requests": tables.requests()}
    return data_quality.distinct_value_estimates(
        dfs_by_name, [SUBSCRIBER.identifier, *SUBSCRIBER.text_features]
    )


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each customer's record between the current and candidate snapshots."""
    tables = Tables(spark, folder)
    return data_quality.snapshot_changes(
        tables.snapshot("current"), tables.snapshot("candidate")
    )
