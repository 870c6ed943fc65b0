"""Parallel reading and writing of CSV files with headers."""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    is_valid_utf8,
    isnan,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from staywatch.errors import LayoutError
from staywatch.functions.csv_text import (
    CSV_OPTIONS,
    NULL_MARKERS,
    WIDENING_TYPES,
    is_well_formed,
    split_fields,
    narrowest_type_index,
)
from staywatch.layout import SUBSCRIBER, RecordLayout
from staywatch.operators.export_lines import (
    infer_types,
    is_data_line,
    find_malformed_lines,
    parse_records,
)
from staywatch.operators.id_set import IS_MEMBER, IdSet
from staywatch.operators.lookup import left_join_lookup
from staywatch.operators.ordering import running_totals
from staywatch.sources.folder import Folder
from staywatch.sources.scratch import materialize, pin_scan_partitions

# A quoted value spanning more lines than this is treated as an unbalanced quote and fails the job.
LONGEST_RECORD_LINES = 100_000

FIELD_COUNT = "_field_count"

_FILE_SPLIT_COLUMNS = ("file_path", "file_block_start")


class CsvExport(NamedTuple):
    """Raw CSV lines with their record layout and ``header``, which may also include the key column.

    ``irregular``, if set, is a subset of ``lines`` that excludes only well-formed single-line records.
    """

    lines: DataFrame
    layout: RecordLayout = SUBSCRIBER
    header: Sequence[str] = ()
    irregular: DataFrame | None = None

    def records(self, missing_marks: Sequence[str] = NULL_MARKERS) -> DataFrame:
        return parse_records(
            self.lines, self.layout, header=self.header, missing_marks=missing_marks
        )

    def malformed(self) -> DataFrame:
        return find_malformed_lines(
            self.lines if self.irregular is None else self.irregular,
            self.layout,
            self.header,
        )


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the directory ``path`` with UTF-8 CSV with headers. Null, empty strings and NaN become empty fields."""
    replacements = {}
    for name, dtype in rows.dtypes:
        if dtype == "string":
            replacements[name] = nullif(name, lit(""))
        elif dtype in ("float", "double"):
            replacements[name] = when(~isnan(name), col(name))
    rows.withColumns(replacements).write.mode("overwrite").options(**CSV_OPTIONS).csv(
        str(path), header=True, lineSep="\n"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read well-formed CSV files, with one task per file split. Only empty fields are read as null.

    Without a schema, types are inferred in an extra pass. ``multi_line`` allows line breaks in quoted
    values. Spark's ``multiLine`` option reads each file in one task, so the lines are merged here instead.
    """
    if not multi_line:
        reader = spark.read.options(**CSV_OPTIONS, header=True, mode="FAILFAST")
        return reader.csv(str(path), schema=schema, inferSchema=schema is None)
    export = open_export(spark, path, multi_line=True)
    names = export.header
    require_well_formed(export.malformed(), path)
    parsed = export.lines.filter(is_data_line()).select(
        split_fields(col("line_text"), names).alias("fields")
    )
    fields = {name: nullif(col("fields")[name], lit("")) for name in names}
    dtypes = (
        {field.name: field.dataType for field in schema}
        if schema
        else _infer_narrowest_types(parsed, fields)
    )
    return parsed.select(
        *(fields[name].cast(dtype).alias(name) for name, dtype in dtypes.items())
    )


def _infer_narrowest_types(
    rows: DataFrame, fields: dict[str, Column]
) -> dict[str, str]:
    def infer_type_index(field: Column) -> Column:
        is_non_finite = field.isin("NaN", "Infinity", "-Infinity")
        return when(is_non_finite, WIDENING_TYPES.index("double")).otherwise(
            narrowest_type_index(field, [""])
        )

    type_indices = rows.agg(
        *(F.max(infer_type_index(field)) for field in fields.values())
    ).first()
    return {
        name: "string" if index is None else WIDENING_TYPES[index]
        for name, index in zip(fields, type_indices)
    }


def require_well_formed(malformed: DataFrame, path: str) -> None:
    """Raise ``LayoutError`` if any line is malformed. Only staging can quarantine such lines."""
    if line := malformed.first():
        raise LayoutError(
            f"line {line.line_no} of {line.file_name} is malformed ({line.reason}); stage {path} first"
        )


def read_export_lines(
    spark: SparkSession,
    path: str,
    multi_line: bool = False,
    with_field_count: bool = False,
) -> DataFrame:
    """Read a file or directory into the columns line_id, file_name, line_no and line_text.

    By default, each line is one row. With ``multi_line``, a record with quoted line breaks becomes one
    row, numbered by its first line. That mode assumes valid quoting, so use it only for well-formed files.
    It also reads the files in place, so they must not change while the result is in use.
    ``with_field_count`` keeps the ``FIELD_COUNT`` column added by :func:`join_quoted_lines`.
    """
    if not multi_line:
        return number_lines(with_file_metadata(spark.read.text(str(path))))
    records = join_quoted_lines(
        number_lines(
            with_file_metadata(spark.read.text(str(path), lineSep="\n")), in_place=True
        )
    )
    return records if with_field_count else records.drop(FIELD_COUNT)


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge the lines of records with quoted line breaks, and strip each record's trailing carriage return.

    Most lines are regular: well-formed data lines with the header's field count. They get that ``FIELD_COUNT``
    and are not shuffled. The remaining lines are materialized in one pass, and only those are shuffled.
    Their ``FIELD_COUNT`` is null, so Spark can filter for them without rescanning ``lines``.
    """
    field_count = _header_field_count(lines)
    text = _record_text(col("line_text"))
    is_regular = (
        (col("line_no") != 1) & (text != "") & is_well_formed(text, field_count)
    )
    regular = lines.filter(is_regular)
    irregular = materialize(lines.filter(~is_regular))
    span_lines = _quoted_spans(irregular)
    if not span_lines.isEmpty():
        # A line inside a quoted value can look like a complete record. Only such lines require an extra pass.
        misclassified = span_lines.join(irregular, "line_id", "left_anti")
        if not misclassified.isEmpty():
            flagged = IdSet(misclassified, "line_id").locate(regular, "line_id")
            regular = flagged.filter(~col(IS_MEMBER)).select(*lines.columns)
            irregular = irregular.unionByName(
                flagged.filter(col(IS_MEMBER)).select(*lines.columns)
            )
        sorted_texts = sort_array(collect_list(struct("line_id", "line_text")))[
            "line_text"
        ]
        grouped = irregular.join(span_lines, "line_id", "left").groupBy(
            coalesce("first_id", "line_id"), "file_name"
        )
        irregular = materialize(
            grouped.agg(F.min("line_no"), array_join(sorted_texts, "\n")).toDF(
                *lines.columns
            )
        )
    regular_with_count = regular.withColumn(FIELD_COUNT, lit(field_count))
    return regular_with_count.unionByName(
        irregular, allowMissingColumns=True
    ).withColumn("line_text", text)


def _header_field_count(lines: DataFrame) -> int:
    header = lines.filter(col("line_no") == 1).first()
    return re.sub(r'"[^"]*"', "", header.line_text if header else "").count(",") + 1


def _record_text(line: Column) -> Column:
    """Normalize a line to valid UTF-8 with no trailing carriage return. Most lines need no change."""
    return when(
        line.endswith("\r") | ~is_valid_utf8(line), regexp_replace(line, r"\r\z", "")
    ).otherwise(line)


def _quoted_spans(lines: DataFrame) -> DataFrame:
    """Return every line_id that belongs to a multi-line record, with that record's first_id.

    Within a file, lines with an odd quote count alternately open and close such records, so only
    those few lines need sorting. A final unpaired line is treated as a single-line record.
    """
    text = col("line_text")
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    boundaries = lines.filter(quote_count % 2 == 1).select(
        "line_id", (col("line_id") - col("line_no")).alias("file_id")
    )
    ranked = running_totals(
        boundaries.withColumn("turn", lit(1)), ["file_id"], ["line_id"], ["turn"]
    )
    spans = ranked.groupBy("file_id", ceil(col("running_turn") / 2)).agg(
        F.min("line_id").alias("first_id"), F.max("line_id").alias("last_id")
    )
    length_error = raise_error(
        f"a quoted value runs over {LONGEST_RECORD_LINES} lines; read the files line by line"
    )
    line_ids = when(
        col("last_id") - col("first_id") < LONGEST_RECORD_LINES,
        sequence("first_id", "last_id"),
    )
    return materialize(
        spans.select(
            "first_id", explode(line_ids.otherwise(length_error)).alias("line_id")
        )
    )


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Attach source file and split metadata to each line of a batch or streaming text source."""
    return text.select(
        *(f"_metadata.{name}" for name in (*_FILE_SPLIT_COLUMNS, "file_name")),
        col("value").alias("line_text"),
    )


def number_lines(raw_lines: DataFrame, in_place: bool = False) -> DataFrame:
    """Assign a per-file line_no and a global line_id to the output of :func:`with_file_metadata`.

    IDs follow file path order, so they do not depend on how Spark splits the files.
    Lines are counted per split, and only those counts are sorted. The result reads a materialized
    copy of the lines or, with ``in_place``, the source files.
    """
    lines = raw_lines.withColumn("read_no", monotonically_increasing_id())
    if in_place:
        # Cast to binary to avoid decoding and re-encoding each line on every pass.
        text = col("line_text")
        lines = pin_scan_partitions(lines.withColumn("line_text", text.cast("binary")))
        lines = lines.withColumn("line_text", text.cast("string"))
    else:
        lines = materialize(lines)
    counts = lines.groupBy(*_FILE_SPLIT_COLUMNS).agg(
        count("*").alias("lines"), F.max("read_no").alias("last_read_no")
    )
    offsets = running_totals(
        counts, [], _FILE_SPLIT_COLUMNS, ["lines"]
    ).withColumnRenamed("running_lines", "last_line_id")
    offsets = offsets.withColumn(
        "last_line_no",
        F.sum("lines").over(Window.partitionBy("file_path").orderBy("last_line_id")),
    )
    remaining_lines = col("last_read_no") - col("read_no")
    return left_join_lookup(lines, offsets, _FILE_SPLIT_COLUMNS).select(
        (col("last_line_id") - remaining_lines).alias("line_id"),
        "file_name",
        (col("last_line_no") - remaining_lines).cast("int").alias("line_no"),
        "line_text",
    )


def header_names(lines: DataFrame) -> list[str]:
    """Return the header's column names. Raise ``LayoutError`` unless all files share one header."""
    headers = lines.filter(col("line_no") == 1).select(col("line_text").alias("header"))
    variants = (
        headers.groupBy(replace("header", lit('"')))
        .agg(F.min("header").alias("header"))
        .limit(2)
        .collect()
    )
    if len(variants) != 1:
        raise LayoutError(
            f"expected one header for all files, found {[row.header for row in variants]}"
        )
    return next(csv.reader([variants[0].header]))


def check_headers(lines: DataFrame, layout: RecordLayout) -> None:
    """Validate headers against ``layout``. Parsing is positional, so mismatched columns would be silently misread."""
    _require_columns(header_names(lines), layout)


def _require_columns(names: list[str], layout: RecordLayout) -> None:
    if names != layout.columns:
        raise LayoutError(
            f"the export has the columns {names}, expected {layout.columns}"
        )


def infer_layout(
    lines: DataFrame, known: RecordLayout = SUBSCRIBER, **roles: str
) -> RecordLayout:
    """Infer an export's layout from its header. ``roles`` name its special columns.

    Columns in the ``known`` layout keep their types, so that one corrupt value cannot make a numeric
    column categorical. Any other feature gets the narrowest type that fits all its values.
    """
    names = header_names(lines)
    features = RecordLayout.of_columns(
        ((name, "string") for name in names), **roles
    ).features
    dtypes = dict(known.fields)
    if not dtypes.keys() >= set(features):
        inferred = infer_types(lines, names, by=[], missing_marks=(*NULL_MARKERS, " "))
        dtypes = (
            dict(inferred.select("column_name", "inferred_type").collect()) | dtypes
        )
    columns = [
        (name, dtypes.get(name, "string") if name in features else "string")
        for name in names
    ]
    return RecordLayout.of_columns(columns, **roles)


def open_export(spark: SparkSession, path: str, multi_line: bool = False) -> CsvExport:
    """Read an export's lines and shared header, without validating the columns against a layout."""
    lines = read_export_lines(spark, path, multi_line, with_field_count=True)
    if not multi_line:
        return CsvExport(lines, header=header_names(lines))
    header = header_names(lines.filter(isnull(FIELD_COUNT)))
    # A multi-line header has more fields than were counted, in which case no line can be assumed well formed.
    irregular = lines.filter(~col(FIELD_COUNT).eqNullSafe(len(header)))
    return CsvExport(
        lines.drop(FIELD_COUNT), header=header, irregular=irregular.drop(FIELD_COUNT)
    )


def read_export(
    spark: SparkSession,
    path: str,
    layout: RecordLayout | None = None,
    multi_line: bool = False,
    known: RecordLayout = SUBSCRIBER,
    **roles: str,
) -> CsvExport:
    """Read an export, with or without the key column. The ``layout`` is inferred if not provided."""
    export = open_export(spark, path, multi_line)
    layout = layout or infer_layout(export.lines, known, **roles)
    _require_columns([name for name in export.header if name != layout.key], layout)
    return export._replace(layout=layout)


def contains_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` refers to CSV files, plain or compressed, or to a directory containing any."""
    return any(
        re.search(r"\.csv(\.\w+)?$", name, re.IGNORECASE)
        for name in (str(path), *Folder(spark, path).names())
    )
