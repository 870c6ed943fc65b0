"""Parse a CSV export into records. The input has one row per line: line_id, file_name, line_no and line_text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    regexp_replace,
    when,
)

from staywatch.functions.csv_text import (
    NULL_MARKERS,
    WIDENING_TYPES,
    is_well_formed,
    split_fields,
    narrowest_type_index,
    cast_field,
)
from staywatch.functions.literals import array_literal
from staywatch.layout import SUBSCRIBER, RecordLayout


def is_data_line() -> Column:
    """Return a predicate that excludes header lines and empty lines."""
    return (col("line_no") != 1) & (col("line_text") != "")


def _parse_fields(
    lines_df: DataFrame, field_names: Sequence[str], keep: Sequence[str | Column]
) -> DataFrame:
    text = col("line_text")
    well_formed_df = lines_df.filter(
        is_data_line() & is_well_formed(text, len(field_names))
    )
    return well_formed_df.withColumn("_fields", split_fields(text, field_names)).select(
        *keep, "_fields.*"
    )


def parse_records(
    lines_df: DataFrame,
    layout: RecordLayout = SUBSCRIBER,
    keep: Sequence[str] = (),
    header: Sequence[str] = (),
    missing_marks: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Parse each well-formed data line into a typed record, with field names from ``header`` or else the layout.

    If the key column is not one of the fields, ``line_id`` is used as the key.
    """
    field_names = header or layout.columns
    if layout.key in field_names:
        fields_df = _parse_fields(lines_df, field_names, keep).withColumn(
            layout.key, cast_field(col(layout.key), "bigint")
        )
    else:
        fields_df = _parse_fields(
            lines_df, field_names, [*keep, col("line_id").alias(layout.key)]
        )
    typed_cols = (
        cast_field(col(name), dtype, missing_marks).alias(name)
        for name, dtype in layout.fields
        if name in field_names
    )
    return fields_df.select(*keep, layout.key, *typed_cols)


def find_malformed_lines(
    lines_df: DataFrame, layout: RecordLayout = SUBSCRIBER, header: Sequence[str] = ()
) -> DataFrame:
    """Return the data lines that :func:`parse_records` drops, each with a rejection ``reason``."""
    text = col("line_text")
    unquoted_fields = regexp_replace(text, r'(?<![^,])"[^"]*(?:""[^"]*)*+"(?![^,])', "")
    reason = when(unquoted_fields.contains('"'), "stray_quote").otherwise(
        "wrong_field_count"
    )
    is_malformed = is_data_line() & ~is_well_formed(text, len(header or layout.columns))
    return lines_df.filter(is_malformed).withColumn("reason", reason)


def infer_types(
    lines_df: DataFrame,
    field_names: Sequence[str],
    by: Sequence[str] = ("file_name",),
    missing_marks: Sequence[str] = ("",),
) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, per group of well-formed lines.

    Returns ``by``, column_name, data_rows, empty_rows and inferred_type. Columns with no values default to string.
    """
    unpivoted_df = _parse_fields(lines_df, field_names, by).unpivot(
        list(by), list(field_names), "column_name", "field"
    )
    type_indexes_df = unpivoted_df.withColumn(
        "width", narrowest_type_index(col("field"), missing_marks)
    )
    widest_type = get(array_literal(WIDENING_TYPES, "string"), F.max("width"))
    return type_indexes_df.groupBy(*by, "column_name").agg(
        count("*").alias("data_rows"),
        count_if(isnull("width")).alias("empty_rows"),
        coalesce(widest_type, lit("string")).alias("inferred_type"),
    )
