"""Stage a raw CSV export as a typed table and quarantine malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywatch.errors import LayoutError
from staywatch.layout import SUBSCRIBER, RecordLayout
from staywatch.session import run_concurrently
from staywatch.sources.csv_files import (
    CsvExport,
    contains_csv,
    infer_layout,
    read_export,
)
from staywatch.sources.datasets import Dataset
from staywatch.sources.folder import Folder
from staywatch.sources.outputs import ensure_no_path_overlap, overwrite_table
from staywatch.sources.store import ModelStore


def stage_lines(
    lines_df: DataFrame,
    target: str,
    quarantine_target: str,
    layout: RecordLayout = SUBSCRIBER,
) -> DataFrame:
    """Parse ``lines_df``, overwrite the staged and quarantine tables, and return the staged table."""
    return _stage(CsvExport(lines_df, layout), target, quarantine_target)


def stage_files(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine_target: str,
    layout: RecordLayout | None = SUBSCRIBER,
    multi_line: bool = False,
    **roles: str,
) -> DataFrame:
    """Stage the CSV files at ``source`` as in :func:`stage_lines`. ``multi_line`` allows newlines in quoted values."""
    for output_path in (target, quarantine_target):
        ensure_no_path_overlap(spark, output_path, source)
    return _stage(
        read_export(spark, source, layout, multi_line, **roles),
        target,
        quarantine_target,
    )


def _stage(export: CsvExport, target: str, quarantine_target: str) -> DataFrame:
    spark = export.lines.sparkSession
    ensure_no_path_overlap(spark, target, quarantine_target)
    staged_df, _ = run_concurrently(
        spark,
        lambda: overwrite_table(export.records(), target),
        lambda: overwrite_table(export.malformed(), quarantine_target),
    )
    return staged_df


def stage_source(
    source: str,
    store: ModelStore,
    layout: RecordLayout | None = SUBSCRIBER,
    multi_line: bool = False,
    **roles: str,
) -> tuple[Dataset, RecordLayout]:
    """Ingest a snapshot into the store from CSV files or a Parquet table of raw CSV lines or parsed records.

    If ``layout`` is None, it is inferred. Columns then keep the live model's types and, unless overridden
    by ``roles``, its column roles. Malformed lines are written to the dataset's :func:`quarantine_path`.
    """
    spark = store.spark
    live_layout = store.load().layout if layout is None and store.versions() else None
    reference_layout = live_layout or SUBSCRIBER
    roles = reference_layout.roles | roles
    if contains_csv(spark, source):
        export = read_export(
            spark, source, layout, multi_line, reference_layout, **roles
        )
    elif "line_text" in (source_df := spark.read.parquet(str(source))).columns:
        export = CsvExport(
            source_df, layout or infer_layout(source_df, reference_layout, **roles)
        )
    else:
        layout = layout or RecordLayout.of_columns(source_df.dtypes, **roles)
        layout.check(source_df, str(source))
        if live_layout:
            _check_feature_types_unchanged(layout, live_layout)
        return store.add_dataset(source_df), layout
    dataset = store.add_dataset(export.records(), made_from=export.lines)
    if not Folder(spark, quarantine_path(store, dataset)).exists("_SUCCESS"):
        overwrite_table(export.malformed(), quarantine_path(store, dataset))
    return dataset, export.layout


def _check_feature_types_unchanged(
    inferred_layout: RecordLayout, live_layout: RecordLayout
) -> None:
    common_features = set(inferred_layout.features) & set(live_layout.features)
    if changed := sorted(
        common_features
        & (set(inferred_layout.text_features) ^ set(live_layout.text_features))
    ):
        raise LayoutError(
            f"{', '.join(changed)} would change between text and number; declare a schema to allow that"
        )


def quarantine_path(store: ModelStore, dataset: Dataset) -> str:
    """Return the path to the Parquet table of malformed lines quarantined while staging the dataset."""
    return f"{store.path}/malformed_lines/{dataset.name}"
