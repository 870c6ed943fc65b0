"""Batch scoring of a full snapshot with a stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywatch.sources.outputs import ensure_no_path_overlap, overwrite_table
from staywatch.sources.snapshots import read_records
from staywatch.sources.store import ModelStore


def write_scores(
    spark: SparkSession,
    source: str,
    store_path: str,
    target: str,
    version: int | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Score every record with the given model version or run (default: latest) and overwrite ``target``."""
    ensure_no_path_overlap(spark, target, source, store_path)
    model = ModelStore(spark, store_path).load(version, run_id)
    layout = model.layout
    scored_df = model.score(read_records(spark, source, layout))
    output_cols = [
        layout.key,
        layout.identifier,
        model.version_column(),
        "margin",
        "prediction",
        "p_stay",
    ]
    return overwrite_table(scored_df.select(*output_cols), target)
