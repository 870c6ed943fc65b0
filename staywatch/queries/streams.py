"""Queries that run each streaming job until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywatch.queries.workspace import new_store
from staywatch.sources.scratch import scratch_path
from staywatch.sources.store import ModelStore
from staywatch.sources.tables import Tables
from staywatch.streaming.running_reports import (
    DailyAccuracy,
    DailyDrift,
    HourlyPredictions,
    LatestRisk,
)
from staywatch.streaming.serving import AsOfService, PayloadService, RequestService
from staywatch.streaming.staging import ExportStaging


def _store_and_output(tables: Tables) -> tuple[ModelStore, str]:
    return new_store(tables.spark, [tables.latest_model()]), scratch_path(
        tables.spark, "stream"
    )


def serve_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Respond to every request using the latest model as of startup."""
    tables = Tables(spark, folder)
    return RequestService(*_store_and_output(tables)).run(tables.path("score_requests"))


def serve_requests_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return one response per request, using the model version that was live when it arrived."""
    tables = Tables(spark, folder)
    service = AsOfService(
        new_store(spark, tables.models), scratch_path(spark, "stream")
    )
    return service.run(tables.path("score_requests"))


def serve_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Score the records in each valid JSON payload and reject invalid payloads."""
    tables = Tables(spark, folder)
    return PayloadService(*_store_and_output(tables)).run(
        tables.path("request_payloads")
    )


def stream_stage_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the export stream and count skipped, staged and quarantined lines per file."""
    return ExportStaging(spark, scratch_path(spark, "stream")).run(
        Tables(spark, folder).path("export_lines")
    )


def stream_daily_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily population stability index (PSI) of request scores against the current snapshot."""
    tables = Tables(spark, folder)
    return DailyDrift(*_store_and_output(tables), tables.snapshot("current")).run(
        tables.path("score_requests")
    )


def stream_hourly_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests, rejections and predicted churners by hour and caller."""
    tables = Tables(spark, folder)
    return HourlyPredictions(*_store_and_output(tables)).run(
        tables.path("score_requests")
    )


def stream_latest_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest churn score for each customer."""
    tables = Tables(spark, folder)
    return LatestRisk(*_store_and_output(tables)).run(tables.path("score_requests"))


def stream_daily_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the latest model's accuracy per feed date, accounting for late-arriving rows and corrections."""
    tables = Tables(spark, folder)
    return DailyAccuracy(*_store_and_output(tables)).run(tables.path("daily_feed"))
