"""Parse the JSON request payloads of the prediction service.

A payload is either ``{"dataframe_records": [{name: value}]}`` or
``{"dataframe_split": {"columns": [name], "data": [[value]]}}``. It is parsed as a variant, which preserves
each value's type. ``from_json`` is too permissive for validation: it ignores trailing text after the
closing brace and returns partial results for values that do not match the schema.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    reverse,
    sha2,
    size,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from staywatch.functions.literals import quoted

# An integer this long makes the parser reject the whole document, although as a double it is simply infinite.
_OVERSIZED_INTEGER_PATTERN = r"(?<![0-9.eE])(?<![eE][+-])[1-9][0-9]{999,}+(?![.eE])"


def parse_payloads(requests_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``records``, each an array of values in ``features`` order, or a rejection ``reason`` for invalid requests.

    ``payload`` is retained only for rejected requests. Duplicate keys resolve to the last value; to allow them, this
    enables ``spark.sql.variant.allowDuplicateKeys`` in the DataFrame's session. A streaming query has its own session.
    """
    requests_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    payload = col("payload")
    reason = col("reason")
    parsed_payload = coalesce(
        _parse_json_strict(payload),
        _parse_json_strict(
            regexp_replace(payload, _OVERSIZED_INTEGER_PATTERN, "1e999")
        ),
    )
    cells_df = _with_cells(requests_df.withColumn("_call", parsed_payload), features)
    numeric_df = cells_df.withColumn(
        "_numbers",
        transform("_cells", lambda record: transform(record, _parse_json_number)),
    )
    return numeric_df.withColumn("reason", _rejection_reason()).select(
        *(name for name in requests_df.columns if name != "payload"),
        when(reason.isNotNull(), payload).alias("payload"),
        reason,
        when(reason.isNull(), col("_numbers")).alias("records"),
    )


def _parse_json_strict(text: Column) -> Column:
    """Parse ``text`` as exactly one JSON value, returning null if it is invalid or has trailing content.

    The parser ignores anything after the first value, so the text is wrapped in an array with its hash as a sentinel.
    A text cannot contain its own hash, so it cannot close the array early or inject elements undetected.
    """
    digest = sha2(text, 256)
    parsed = try_parse_json(
        concat(lit("["), text, lit(',"'), digest, lit('"]'))
    ).try_cast("array<variant>")

    def verify_and_unwrap(items: Column) -> Column:
        return when(
            (size(items) == 2) & (get(items, 1).try_cast("string") == digest),
            get(items, 0),
        )

    # Transforming a one-element array binds the result to a lambda variable, so the text is parsed only once.
    return transform(array(parsed), verify_and_unwrap)[0]


def _with_cells(requests_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the fields of both payload formats (null if missing or mistyped), and each record's values as ``_cells``."""
    record_schema = ", ".join(f"{quoted(name)}: variant" for name in features)
    extracted_df = requests_df.withColumns(
        {
            "_objects": try_variant_get(
                "_call", "$.dataframe_records", f"array<struct<{record_schema}>>"
            ),
            "_names": reverse(
                try_variant_get("_call", "$.dataframe_split.columns", "array<string>")
            ),
            "_rows": try_variant_get(
                "_call", "$.dataframe_split.data", "array<array<variant>>"
            ),
        }
    )
    negative_indexes = transform(
        lit(list(features)), lambda name: -array_position("_names", name).cast("int")
    )
    records_format_values = transform(
        "_objects", lambda record: array(*(record[name] for name in features))
    )
    split_format_values = transform(
        "_rows",
        lambda row: transform(
            "_places", lambda index: when(index < 0, try_element_at(row, index))
        ),
    )
    return extracted_df.withColumn("_places", negative_indexes).withColumn(
        "_cells", coalesce(records_format_values, split_format_values)
    )


def _parse_json_number(value: Column) -> Column:
    """Cast a numeric variant to double via its JSON text; a direct cast would also accept strings and booleans."""
    return to_json(value).try_cast("double")


def _rejection_reason() -> Column:
    def has_field(name: str) -> Column:
        return try_variant_get("_call", f"$.{name}", "variant").isNotNull()

    is_records_format = forall(
        "_objects", lambda record: record.isNotNull()
    ) & ~has_field("dataframe_split")
    is_split_format = (
        isnotnull("_names") & isnotnull("_rows") & ~has_field("dataframe_records")
    )
    return (
        when(isnull("payload"), "no_payload")
        .when(isnull("_call"), "invalid_json")
        .when(
            ~when(isnotnull("_objects"), is_records_format).otherwise(is_split_format),
            "unknown_shape",
        )
        .when(
            exists(
                "_rows", lambda row: ~array_size(row).eqNullSafe(array_size("_names"))
            ),
            "ragged_rows",
        )
        .when(size("_cells") == 0, "no_records")
        .when(
            forall(flatten("_numbers"), lambda number: F.abs(number) < math.inf), None
        )
        .when(
            exists(flatten("_cells"), lambda value: value.isNull()), "missing_feature"
        )
        .otherwise("not_a_number")
    )
