"""Streaming ingestion of CSV exports into staging tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import DataStreamReader

from staywatch.layout import SUBSCRIBER, RecordLayout
from staywatch.operators.export_lines import (
    is_data_line,
    find_malformed_lines,
    parse_records,
)
from staywatch.operators.lookup import union_all
from staywatch.session import run_concurrently
from staywatch.sources.csv_files import check_headers, number_lines, with_file_metadata
from staywatch.sources.merged_table import MergedTable
from staywatch.sources.tables import EXPORT_LINES_SCHEMA
from staywatch.streaming.batch_tables import BatchTable
from staywatch.streaming.job import StreamJob

IDS_PER_BATCH = 2**40

_COUNT_COLUMNS = (
    "total_lines",
    "skipped_lines",
    "staged_rows",
    "quarantined_lines",
    "usable_rows",
)


class ExportStaging(StreamJob):
    """Appends typed records to ``staged`` and malformed lines to ``quarantine``, and tracks counts per file."""

    def __init__(
        self, spark: SparkSession, output: str, layout: RecordLayout = SUBSCRIBER
    ) -> None:
        super().__init__(spark, output, EXPORT_LINES_SCHEMA)
        self._layout = layout
        staged_schema = f"file_name string, `{layout.key}` bigint, {layout.ddl()}"
        self.staged = BatchTable(spark, self.location("staged"), staged_schema)
        self.quarantine = BatchTable(
            spark, self.location("quarantine"), f"{EXPORT_LINES_SCHEMA}, reason string"
        )
        counts_schema = ", ".join(
            ["file_name string", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
        )
        self._files = MergedTable(spark, self.location("files"), counts_schema, _add_up)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        staged, quarantined = run_concurrently(
            self.spark,
            lambda: self.staged.append(
                parse_records(batch, self._layout, keep=["file_name"]), batch_id
            ),
            lambda: self.quarantine.append(
                find_malformed_lines(batch, self._layout), batch_id
            ),
        )
        file_counts = [
            _aggregate_file_counts(
                batch, total_lines=count("*"), skipped_lines=count_if(~is_data_line())
            ),
            _aggregate_file_counts(
                staged,
                staged_rows=count("*"),
                usable_rows=count_if(self._layout.is_usable()),
            ),
            _aggregate_file_counts(quarantined, quarantined_lines=count("*")),
        ]
        self._files.merge(union_all(file_counts), batch_id)

    def result(self) -> DataFrame:
        return self._files.read()


class ExportFileStaging(ExportStaging):
    """Stages raw CSV files. An invalid header fails the job before that file is staged."""

    def open(self, reader: DataStreamReader, source: str) -> DataFrame:
        return with_file_metadata(reader.schema("value string").text(source))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch).withColumn(
            "line_id", col("line_id") + batch_id * IDS_PER_BATCH
        )
        if not lines.isEmpty():
            check_headers(lines, self._layout)
            super().process(lines, batch_id)


def _aggregate_file_counts(rows: DataFrame, **counts: Column) -> DataFrame:
    return rows.groupBy("file_name").agg(
        *(counts.get(name, lit(0)).alias(name) for name in _COUNT_COLUMNS)
    )


def _add_up(tallies: DataFrame) -> DataFrame:
    return _aggregate_file_counts(
        tallies, **{name: F.sum(name) for name in _COUNT_COLUMNS}
    )
