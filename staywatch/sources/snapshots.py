"""Readers for a job's input snapshot, stored as Parquet or as well-formed CSV with an optional key column."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, regexp_count, sequence, when

from staywatch.errors import LayoutError
from staywatch.functions.csv_text import NULL_MARKERS
from staywatch.layout import SUBSCRIBER, RecordLayout
from staywatch.operators.export_lines import is_data_line
from staywatch.operators.id_set import SMALLER_MEMBERS, IdSet
from staywatch.sources.csv_files import (
    CsvExport,
    contains_csv,
    open_export,
    read_export,
    require_well_formed,
)
from staywatch.sources.scratch import materialize

DEFAULT_NULL_MARKERS = ("",)


class Snapshot(NamedTuple):
    records: DataFrame
    layout: RecordLayout


def read_snapshot(
    spark: SparkSession,
    source: str,
    layout: RecordLayout | None = SUBSCRIBER,
    missing_marks: Sequence[str] = NULL_MARKERS,
    single_pass: bool = False,
    **column_roles: str,
) -> Snapshot:
    """Read a snapshot of keyed records. If ``layout`` is None, infer it from the source and ``column_roles``.

    CSV records may span multiple lines, and fields matching ``missing_marks`` are read as null. If the files
    have no key column, sequential keys are generated from 1 in file name order. Malformed records raise an error.
    Records with generated keys are materialized to avoid reparsing, unless ``single_pass`` is set.
    """
    if not contains_csv(spark, source):
        records = spark.read.parquet(str(source))
        layout = layout or RecordLayout.of_columns(records.dtypes, **column_roles)
        layout.check(records, str(source))
        return Snapshot(records, layout)
    export = read_export(spark, source, layout, multi_line=True, **column_roles)
    return Snapshot(
        _keyed_records(export, source, missing_marks, single_pass), export.layout
    )


def read_records(spark: SparkSession, source: str, layout: RecordLayout) -> DataFrame:
    """Read records for scoring. Unlike in :func:`read_snapshot`, the label column is optional."""
    if not contains_csv(spark, source):
        return spark.read.parquet(str(source))
    export = open_export(spark, source, multi_line=True)._replace(layout=layout)
    if missing_columns := [
        name for name in layout.columns if name not in (*export.header, layout.label)
    ]:
        raise LayoutError(f"{source} has no column named {', '.join(missing_columns)}")
    return _keyed_records(export, source, NULL_MARKERS)


def _keyed_records(
    export: CsvExport,
    source: str,
    missing_marks: Sequence[str],
    single_pass: bool = False,
) -> DataFrame:
    require_well_formed(export.malformed(), source)
    if export.layout.key in export.header:
        return export.records(missing_marks)
    with_offsets = IdSet(
        _skipped_ids(export.irregular), "line_id", without_gaps=True
    ).locate(export.lines, "line_id")
    renumbered = with_offsets.withColumn(
        "line_id", col("line_id") - col(SMALLER_MEMBERS)
    )
    records = export._replace(lines=renumbered).records(missing_marks)
    return records if single_pass else materialize(records)


def _skipped_ids(lines: DataFrame) -> DataFrame:
    """Return each line_id that does not start a record: headers, empty lines and continuation lines."""
    first_id = col("line_id") + is_data_line().cast("int")
    last_id = col("line_id") + regexp_count("line_text", lit("\n"))
    return lines.select(
        explode(when(first_id <= last_id, sequence(first_id, last_id))).alias("line_id")
    )
