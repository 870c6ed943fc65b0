"""Validation, parsing and type inference for CSV lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_csv, lit, octet_length, replace, when

from staywatch.functions.literals import quoted
from staywatch.functions.numbers import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    parse_integer,
    parse_number,
)

# Strings that export tools write for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Embedded quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Candidate types for schema inference, ordered from narrowest to widest.
WIDENING_TYPES = ("int", "bigint", "double", "string")

_FIELD_PATTERN = r'(?>"[^"]*(?:""[^"]*)*+"|[^",]*)'


def is_well_formed(line: Column, field_count: int) -> Column:
    """Return true if the line has exactly ``field_count`` fields, each either fully quoted or free of quotes.

    Spark's CSV reader parses stray quotes leniently, so it cannot be used for this check.
    """
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    pattern = r"\A" + ",".join([_FIELD_PATTERN] * field_count) + r"\z"
    return when(line.contains('"'), line.rlike(pattern)).otherwise(
        comma_count == field_count - 1
    )


def split_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Parse a well-formed line into a struct of unquoted string fields. An empty field may be null or ''."""
    schema = ", ".join(f"{quoted(name)} string" for name in field_names)
    return from_csv(line, schema, {**CSV_OPTIONS, "lineSep": "\n"})


def cast_field(
    field: Column, dtype: str, null_markers: Sequence[str] = NULL_MARKERS
) -> Column:
    """Cast an unquoted field to a string or numeric type. Null markers and invalid numbers become null."""
    if dtype == "string":
        return when(~field.isin(*null_markers), field)
    return (
        parse_number(field).cast(dtype)
        if dtype in ("float", "double")
        else parse_integer(field, dtype)
    )


def narrowest_type_index(field: Column, null_markers: Sequence[str]) -> Column:
    """Return the ``WIDENING_TYPES`` index of the narrowest type that fits the field, or null for a missing value."""
    int_index = (
        when(field.try_cast("int").isNotNull(), 0)
        .when(field.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    has_non_numeric_prefix = field >= "A"
    return (
        when(field.isNull() | field.isin(*null_markers), None)
        .when(has_non_numeric_prefix, 3)
        .when(field.rlike(INTEGER_PATTERN), int_index)
        .when(field.rlike(NUMBER_PATTERN), 2)
        .otherwise(3)
    )
