"""Helpers for writing job output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staywatch.errors import StaywatchError
from staywatch.sources.folder import Folder


def ensure_no_path_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise if the output path equals, contains or is inside an input path, as overwriting would destroy that input."""
    qualified_output = Folder(spark, output_path).full_path()
    for input_path in input_paths:
        qualified_input = Folder(spark, input_path).full_path()
        if qualified_input.startswith(qualified_output) or qualified_output.startswith(
            qualified_input
        ):
            raise StaywatchError(f"the output {output_path} overlaps {input_path}")


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df``, and return a DataFrame that reads it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path)).select(*df.columns)
