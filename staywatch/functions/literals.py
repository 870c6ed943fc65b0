"""Putting names and fitted values into expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def quoted(name: str) -> str:
    """A column name as SQL text."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float) -> str:
    """A double as SQL text that parses back to the same bits."""
    return f"double('{float(value)!r}')"


def array_literal(values: Iterable, element_type: str) -> Column:
    """A constant array, sent to the JVM in one call; ``lit`` makes one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
