"""Jobs that derive one table from a snapshot. Each overwrites ``target`` and returns the written data.

The source is Parquet or CSV, read by :func:`read_snapshot` using ``layout`` and ``roles``. When encoding
CSV input, only empty fields are treated as null, so strings such as ``None`` remain valid categories.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staywatch.functions.draws import DEFAULT_SEED
from staywatch.layout import SUBSCRIBER, RecordLayout
from staywatch.operators.categories import CategoryDictionary
from staywatch.operators.encoding import encode_fractional, fit_encoder
from staywatch.operators.lookup import union_all
from staywatch.operators.perturbation import Perturbation, perturb
from staywatch.operators.split import TEST, TEST_FRACTION, TRAIN
from staywatch.operators.split_table import SplitTable, encode_and_split
from staywatch.session import setting, run_concurrently
from staywatch.sources.csv_files import read_csv, write_csv
from staywatch.sources.outputs import ensure_no_path_overlap, overwrite_table
from staywatch.sources.scratch import scratch_path
from staywatch.sources.snapshots import DEFAULT_NULL_MARKERS, read_snapshot


def write_encoded(
    spark: SparkSession,
    source: str,
    target: str,
    layout: RecordLayout | None = SUBSCRIBER,
    fractional: bool = False,
    as_csv: bool = False,
    **roles: str,
) -> DataFrame:
    """Write a numerically encoded snapshot, fitting category codes and the imputation value on it alone."""
    ensure_no_path_overlap(spark, target, source)
    snapshot_df, layout = read_snapshot(
        spark, source, layout, DEFAULT_NULL_MARKERS, **roles
    )
    encoded_df = (
        encode_fractional(snapshot_df, layout)
        if fractional
        else fit_encoder(snapshot_df, layout).transform(snapshot_df)
    )
    return (
        _overwrite_numeric_csv(encoded_df, target)
        if as_csv
        else overwrite_table(encoded_df, target)
    )


def write_dictionary(
    spark: SparkSession,
    source: str,
    target: str,
    layout: RecordLayout | None = SUBSCRIBER,
    **roles: str,
) -> DataFrame:
    """Write the category codes of the text features and label for consistent encoding and decoding downstream."""
    ensure_no_path_overlap(spark, target, source)
    snapshot_df, layout = read_snapshot(
        spark, source, layout, DEFAULT_NULL_MARKERS, **roles
    )
    return overwrite_table(
        CategoryDictionary(snapshot_df, [*layout.text_features, layout.label]).table(),
        target,
    )


def write_splits(
    spark: SparkSession,
    source: str,
    target: str,
    layout: RecordLayout | None = SUBSCRIBER,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    as_csv: bool = False,
    **roles: str,
) -> SplitTable:
    """Encode and split a snapshot into the Parquet partitions ``split=train`` and ``split=test``.

    With ``as_csv``, the output directories are ``encoded``, ``train_features``, ``train_labels``,
    ``test_features`` and ``test_labels``. Each includes the key column for joining features to labels.
    """
    ensure_no_path_overlap(spark, target, source)
    split_table = encode_and_split(
        *read_snapshot(spark, source, layout, DEFAULT_NULL_MARKERS, **roles),
        test_share,
        seed,
    )
    written_df = (
        _replace_csv_splits(split_table, target)
        if as_csv
        else overwrite_table(split_table.rows, target, ["split"])
    )
    return replace(split_table, rows=written_df)


def write_perturbed(
    spark: SparkSession,
    source: str,
    target: str,
    layout: RecordLayout | None = SUBSCRIBER,
    perturbation: Perturbation = Perturbation(),
    as_csv: bool = False,
    **roles: str,
) -> DataFrame:
    """Write a perturbed copy of a snapshot for use as a candidate dataset in monitoring.

    With ``as_csv``, the files omit the key column; reading them in filename order yields the records in key order.
    """
    ensure_no_path_overlap(spark, target, source)
    snapshot_df, layout = read_snapshot(spark, source, layout, **roles)
    perturbed_df = perturb(snapshot_df, layout.key, perturbation, in_key_order=as_csv)
    if not as_csv:
        return overwrite_table(perturbed_df, target)
    write_csv(perturbed_df.drop(layout.key), target)
    return perturbed_df


def _replace_csv_splits(split_table: SplitTable, target: str) -> DataFrame:
    split_table = replace(split_table, rows=_materialize_by_split(split_table.rows))
    output_dfs = {"encoded": split_table.rows.drop("split")}
    for split in (TRAIN, TEST):
        output_dfs |= {
            f"{split}_features": split_table.features(split),
            f"{split}_labels": split_table.labels(split),
        }
    write_tasks = (
        partial(_overwrite_numeric_csv, df, f"{target}/{name}")
        for name, df in output_dfs.items()
    )
    written_dfs = dict(
        zip(output_dfs, run_concurrently(split_table.rows.sparkSession, *write_tasks))
    )
    split_dfs = (
        written_dfs[f"{split}_features"]
        .join(written_dfs[f"{split}_labels"], split_table.layout.key)
        .withColumn("split", lit(split))
        for split in (TRAIN, TEST)
    )
    return union_all(split_dfs).select(*split_table.rows.columns)


def _materialize_by_split(rows: DataFrame) -> DataFrame:
    """Materialize the rows once in a scratch directory, partitioned by split so each can be read independently."""
    spark = rows.sparkSession
    # Allowing more concurrent file writers than splits lets each task write its rows without sorting them first.
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "3"):
        return overwrite_table(rows, scratch_path(spark, "sides"), ["split"])


def _overwrite_numeric_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write a numeric DataFrame as CSV, overwriting existing files, and return the data read back from them."""
    write_csv(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema)
