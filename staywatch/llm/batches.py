"""Apply vectorized functions to a DataFrame's texts in Arrow batch slices of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staywatch.llm.arrays import lengths_to_offsets, is_run_start

SLICE_BYTES = 2**20
ROW_BYTES = 256

Columns = Sequence[pa.Array | np.ndarray | list]


def slice_bounds(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array of texts or lists into slices of about ``limit`` bytes or elements, never splitting a value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    starts = lengths_to_offsets(lengths.fill_null(0).to_numpy() + ROW_BYTES)[:-1]
    boundaries = [*np.flatnonzero(is_run_start(starts // limit)).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    input_cols: Sequence[str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF. Only the input columns leave the JVM.

    ``func`` takes one array per input column, sliced by the size of the first, and returns one per output column.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for bounds in slice_bounds(batch.field(0), slice_bytes):
                yield _to_record_batch(
                    func(*batch[bounds].flatten()), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    compute_udf = arrow_udf(apply_to_slices, spark_schema).asNondeterministic()
    result_col = temp_column_name()
    result_df = df.withColumn(result_col, compute_udf(struct(*input_cols)))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches. It may yield any number of rows, in columnar form."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each slice of a DataFrame with a ``text`` column to any number of output rows."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[bounds])
            for batch in batches
            for bounds in slice_bounds(batch["text"])
        )

    return map_partitions(df, apply_to_slices, schema)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
