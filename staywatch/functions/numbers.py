"""Numeric parsing for dirty columns. Missing values are always null, never NaN or infinity."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when
from pyspark.sql.types import IntegralType, StringType

# Spark's cast also accepts strings such as '12d', '0x1p3' and 'NaN', so validate with a regex first.
_DIGITS = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
DECIMAL_PATTERN = rf"\A\s*{_DIGITS}\s*\z"
NUMBER_PATTERN = rf"\A\s*{_DIGITS}(?:[eE][+-]?[0-9]+)?\s*\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Fast path for the common case: short decimals cannot overflow, so they are cast only once.
_SHORT_DECIMAL_PATTERN = r"\A[0-9]{1,18}(?:\.[0-9]*)?\z"


def finite_or_null(number: Column) -> Column:
    """Replace infinity and NaN with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < math.inf, number)


def clean_number(df: DataFrame, name: str) -> Column:
    """Replace NaN and infinity with null in a numeric column, preserving its data type."""
    return (
        col(name)
        if isinstance(df.schema[name].dataType, IntegralType)
        else finite_or_null(col(name))
    )


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is invalid or not finite."""
    number = text.try_cast("double")
    return when(text.rlike(_SHORT_DECIMAL_PATTERN), number).when(
        text.rlike(NUMBER_PATTERN), finite_or_null(number)
    )


def parse_integer(text: Column, dtype: str = "int") -> Column:
    """Parse a string as an integer that fits ``dtype``, or return null: '12.0' gives 12 and '12.5' gives null."""
    number = text.try_cast("double")
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype)).when(
        text.rlike(NUMBER_PATTERN) & (number % 1 == 0), number.try_cast(dtype)
    )


def cast_to_double(df: DataFrame, name: str) -> Column:
    """Cast a string or numeric column to double, preserving the fractional part."""
    return (
        parse_number(col(name))
        if _is_text(df, name)
        else clean_number(df, name).cast("double")
    )


def truncate_to_int(df: DataFrame, name: str) -> Column:
    """Truncate a string or numeric column toward zero; null on 32-bit overflow or for strings with an exponent."""
    column = col(name)
    truncated = column.try_cast("double").try_cast("int")
    return (
        when(column.rlike(DECIMAL_PATTERN), truncated)
        if _is_text(df, name)
        else truncated
    )


def round_to_cents(number: Column) -> Column:
    """Round to two decimals, with ties toward +infinity. Doubles too large to have a fractional part are unchanged."""
    return when(F.abs(number) < 2.0**52, floor(number * 100 + 0.5) / 100).otherwise(
        number
    )


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)
