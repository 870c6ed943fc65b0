"""Tests for streaming jobs with out-of-order data, restarts and model updates."""

import json
import random
import threading
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from staywatch.layout import SUBSCRIBER
from staywatch.queries import streams_sql
from staywatch.sources.merged_table import MergedTable
from staywatch.sources.tables import (
    PAYLOADS_SCHEMA,
    Tables,
    feed_schema,
    requests_schema,
)
from staywatch.streaming import running_reports
from staywatch.streaming.running_reports import (
    DailyAccuracy,
    DailyDrift,
    HourlyPredictions,
    LatestRisk,
)
from staywatch.streaming.staging import ExportFileStaging, ExportStaging
from tests.builders import (
    DEFAULT_RECORD,
    START,
    feed_row,
    model,
    request,
    table,
    write_edge_case_tables,
    write_parquet,
)
from tests.comparison import assert_same_rows
from tests.conftest import Stopped

SOURCE_AND_SQL = {
    ExportStaging: ("export_lines", streams_sql.FILE_LINE_COUNTS),
    DailyDrift: ("score_requests", streams_sql.DAILY_REQUEST_DRIFT),
    HourlyPredictions: ("score_requests", streams_sql.HOURLY_PREDICTIONS),
    LatestRisk: ("score_requests", streams_sql.LATEST_RISKS),
    DailyAccuracy: ("daily_feed", streams_sql.DAILY_ACCURACY),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(spark, write_edge_case_tables(tmp_path_factory.mktemp("tables")))


def run_and_stop_before_commit(job, source):
    """Write the job's next micro-batch in full, then fail before Spark commits it to the checkpoint."""
    original_process = job.process

    def process_then_fail(batch, batch_id):
        original_process(batch, batch_id)
        raise Stopped

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.run(source)


def write_requests(input_dir, name, *requests):
    write_parquet(input_dir / f"{name}.parquet", requests, requests_schema())


def collect_request_versions(responses_df):
    return sorted(responses_df.select("request_id", "model_version").collect())


def test_csv_files_are_staged_incrementally_with_unique_row_ids(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    header = ",".join(SUBSCRIBER.columns)
    line = ",".join(map(str, DEFAULT_RECORD.values()))
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("\n".join([header, line, line, "", line[:9]]))
    run_and_stop_before_commit(ExportFileStaging(spark, output_dir), input_dir)
    (input_dir / "b.csv").write_text("\n".join([header, line]))
    job = ExportFileStaging(spark, output_dir)
    assert_same_rows(
        job.run(input_dir), [("a.csv", 5, 2, 2, 1, 2), ("b.csv", 2, 1, 1, 0, 1)]
    )
    assert job.staged.read().select("row_id").distinct().count() == 3
    assert job.quarantine.read().select("file_name", "line_no").collect() == [
        ("a.csv", 5)
    ]


def test_failure_between_recording_requests_and_merging_counts_loses_no_data(
    spark, store, tmp_path, stop_before
):
    store.import_models([model(spark)])
    write_requests(tmp_path / "inbox", "a", request(1), request(2))
    stop_before(MergedTable, "merge")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        HourlyPredictions(store, tmp_path / "output").run(tmp_path / "inbox")
    assert (
        HourlyPredictions(store, tmp_path / "output")
        .run(tmp_path / "inbox")
        .first()
        .requests
        == 2
    )


def test_hourly_windows_are_independent_of_session_time_zone(
    spark, store, tmp_path, set_conf
):
    set_conf("spark.sql.session.timeZone", "America/New_York")
    store.import_models([model(spark)])
    # This timestamp falls in the hour New York skips when daylight saving time starts.
    write_requests(tmp_path / "inbox", "a", request(1, hours=26.5))
    (row,) = (
        HourlyPredictions(store, tmp_path / "output").run(tmp_path / "inbox").collect()
    )
    assert row.hour_start == START + timedelta(hours=26)


@pytest.mark.parametrize("report", [DailyAccuracy, HourlyPredictions, LatestRisk])
def test_report_pins_model_version_across_restarts(spark, store, tmp_path, report):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    make_row, schema = (
        (feed_row, feed_schema())
        if report is DailyAccuracy
        else (request, requests_schema())
    )
    store.import_models([model(spark, 1)])
    uninterrupted_job = report(store, tmp_path / "uninterrupted")
    write_parquet(input_dir / "a.parquet", [make_row(1, customer_id="a")], schema)
    run_and_stop_before_commit(report(store, output_dir), input_dir)
    store.import_models([model(spark, 2, intercept=-5.0)])
    write_parquet(input_dir / "b.parquet", [make_row(2, customer_id="b")], schema)
    assert_same_rows(
        report(store, output_dir).run(input_dir), uninterrupted_job.run(input_dir)
    )
    assert spark.read.parquet(f"{output_dir}/*/parts/*").select(
        "model_version"
    ).distinct().collect() == [(1,)]


def test_correction_is_deduplicated_only_against_rows_with_same_key(
    spark, store, tmp_path, monkeypatch
):
    store.import_models([model(spark)])
    input_dir = tmp_path / "inbox"
    job = DailyAccuracy(store, tmp_path / "output")
    dedup_input_counts = []
    for file_index in range(6):
        rows = [
            feed_row(key, customer_id=f"C{key}")
            for key in range(100 * file_index, 100 * file_index + 100)
        ]
        write_parquet(input_dir / f"{file_index}.parquet", rows, feed_schema())
    job.run(input_dir, files_per_batch=1)
    original_latest_per_key = running_reports.latest_per_key

    def count_and_deduplicate(df, *args):
        dedup_input_counts.append(df.count())
        return original_latest_per_key(df, *args)

    monkeypatch.setattr(running_reports, "latest_per_key", count_and_deduplicate)
    write_parquet(
        input_dir / "late.parquet",
        [feed_row(999, customer_id="C7", churn="Yes")],
        feed_schema(),
    )
    assert job.run(input_dir).collect() == [(START.date(), 600, 1, 600, 1 / 600)]
    assert max(dedup_input_counts) == 2


def test_invalid_correction_retracts_row_and_drops_empty_day(spark, store, tmp_path):
    store.import_models([model(spark)])
    input_dir = tmp_path / "inbox"
    job = DailyAccuracy(store, tmp_path / "output")
    write_parquet(
        input_dir / "a.parquet", [feed_row(1, day=0), feed_row(2, day=1)], feed_schema()
    )
    assert job.run(input_dir).count() == 2
    write_parquet(
        input_dir / "b.parquet", [feed_row(3, day=0, churn=None)], feed_schema()
    )
    assert job.run(input_dir).collect() == [(START.date() + timedelta(1), 1, 0, 1, 0.0)]
