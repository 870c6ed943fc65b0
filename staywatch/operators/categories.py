"""Ordinal encoding of string columns. Codes start at 1, with null first and other values in code point order.

Categories of low-cardinality columns are held in memory. Free text and identifiers can have as many distinct
values as the table has rows, so their categories stay in a DataFrame and are indexed and joined in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    find_in_set,
    get,
    isnull,
    lit,
    row_number,
    try_divide,
    when,
)

from staywatch.functions.literals import array_literal
from staywatch.operators.lookup import (
    ROW_OVERHEAD_BYTES,
    left_join_lookup,
    can_broadcast,
    estimate_row_bytes,
    union_all,
)
from staywatch.operators.ordering import with_global_row_number
from staywatch.sources.local import create_local_df
from staywatch.sources.scratch import materialize

UNSEEN_CODE = 0
LISTED_BYTES = 2 * 2**20

# Up to this length, scanning a comma-separated list is cheaper than probing a hash table.
SCANNED_BYTES = 512
SCANNED_VALUES_WITH_COMMA = 4


@dataclass(frozen=True)
class ListedCategories:
    """Categories held in memory, in code order. A duplicate value gets the code of its first occurrence."""

    values: tuple[str | None, ...]

    needs_shuffle = False

    @property
    def size(self) -> int:
        return len(self.values)

    @property
    def has_null(self) -> bool:
        return None in self._codes

    @cached_property
    def _codes(self) -> dict[str | None, int]:
        return {
            value: code for code, value in reversed(list(enumerate(self.values, 1)))
        }

    def code_of(self, value: str | None) -> int:
        return self._codes.get(value, UNSEEN_CODE)

    def as_table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, self._codes.items(), "category string, code int")

    def encode(
        self, rows: DataFrame, column: str, temp_col: str
    ) -> tuple[DataFrame, Column]:
        """Return ``rows``, possibly with ``temp_col`` added, and an expression for the code of ``column``."""
        non_null_values = [value for value in self._codes if value is not None]
        with_comma = [value for value in non_null_values if "," in value]
        text_bytes = sum(len(value.encode()) + 1 for value in non_null_values)
        if text_bytes > SCANNED_BYTES or len(with_comma) > SCANNED_VALUES_WITH_COMMA:
            lookup_df = self.as_table(rows.sparkSession)
            return _join_category_codes(
                rows,
                lookup_df,
                text_bytes + self.size * ROW_OVERHEAD_BYTES,
                column,
                temp_col,
            )
        without_comma = [value for value in non_null_values if "," not in value]
        position = find_in_set(column, lit(",".join(without_comma)))
        # With an empty list, find_in_set still matches the empty string at position 1.
        code = get(
            array_literal(
                [UNSEEN_CODE, *map(self.code_of, without_comma or [""])], "int"
            ),
            position,
        )
        for value in with_comma:
            code = when(col(column) == value, self.code_of(value)).otherwise(code)
        return rows, coalesce(code, lit(self.code_of(None)))

    def decode(
        self, rows: DataFrame, code: Column, temp_col: str
    ) -> tuple[DataFrame, Column]:
        """Return ``rows`` and an expression for the category of ``code``, which is null for unknown codes."""
        return rows, get(array_literal(self.values, "string"), code.cast("int") - 1)


@dataclass(frozen=True)
class TabledCategories:
    """Categories stored in a ``table`` of (category, code), with the same interface as :class:`ListedCategories`."""

    table: DataFrame
    size: int
    table_bytes: int
    has_null: bool

    def code_of(self, value: str | None) -> int:
        row = self.table.filter(col("category").eqNullSafe(value)).first()
        return row["code"] if row else UNSEEN_CODE

    def as_table(self, spark: SparkSession) -> DataFrame:
        return self.table

    def encode(
        self, rows: DataFrame, column: str, temp_col: str
    ) -> tuple[DataFrame, Column]:
        return _join_category_codes(
            rows, self.table, self.table_bytes, column, temp_col
        )

    def decode(
        self, rows: DataFrame, code: Column, temp_col: str
    ) -> tuple[DataFrame, Column]:
        """Decode with a plain join. Intended for unskewed codes such as random draws, where that performs best."""
        join_key = f"{temp_col}_code"
        lookup_df = self.table.toDF(temp_col, join_key)
        joined_df = rows.withColumn(join_key, code).join(
            lookup_df if self.needs_shuffle else broadcast(lookup_df), join_key, "left"
        )
        return joined_df, col(temp_col)

    @property
    def needs_shuffle(self) -> bool:
        return not can_broadcast(self.table_bytes)


Categories = ListedCategories | TabledCategories


def _join_category_codes(
    rows: DataFrame, lookup_df: DataFrame, lookup_bytes: int, column: str, temp_col: str
) -> tuple[DataFrame, Column]:
    joined_df = left_join_lookup(
        rows, lookup_df.toDF(column, temp_col), [column], lookup_bytes
    )
    return joined_df, coalesce(col(temp_col).cast("int"), lit(UNSEEN_CODE))


def text_columns(df: DataFrame, excluding: Sequence[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [
        name for name, dtype in df.dtypes if dtype == "string" and name not in excluding
    ]


class CategoryDictionary:
    """The distinct values of string columns and the ``means`` of numeric expressions, computed in a single pass."""

    def __init__(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        numeric_exprs: Sequence[Column] = (),
    ) -> None:
        self.columns = list(columns)
        numeric_cols = [f"_number_{index}" for index in range(len(numeric_exprs))]
        projected_df = rows.select(
            *columns,
            *(
                expr.cast("double").alias(name)
                for name, expr in zip(numeric_cols, numeric_exprs)
            ),
        )
        unpivoted_df = projected_df.unpivot(
            numeric_cols, self.columns, "column_name", "category"
        )
        # Keep the numeric values for only one unpivoted column, so each input row is counted once.
        masked_exprs = {
            name: when(col("column_name") == self.columns[-1], col(name))
            for name in numeric_cols
        }
        agg_exprs = {
            f"{name}_{agg_fn.__name__}": agg_fn(expr)
            for name, expr in masked_exprs.items()
            for agg_fn in (F.sum, count)
        }
        counts_df = unpivoted_df.groupBy("column_name", "category").agg(
            count("*").alias("row_count"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        materialized_df = materialize(counts_df)
        self._counts = materialized_df.drop(*agg_exprs)
        stats_df = materialized_df.groupBy("column_name").agg(
            count("*").alias("size"),
            F.sum(estimate_row_bytes(self._counts)).alias("table_bytes"),
            bool_or(isnull("category")).alias("has_null"),
            *(
                try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
                for name in numeric_cols
            ),
        )
        column_stats = {row.column_name: row for row in stats_df.collect()}
        self.means = [
            column_stats[self.columns[-1]][name] if column_stats else None
            for name in numeric_cols
        ]
        self._large = {
            name: row
            for name, row in column_stats.items()
            if row.table_bytes > LISTED_BYTES
        }
        self._small = self._counts.filter(~col("column_name").isin(list(self._large)))

    @cached_property
    def _numbered(self) -> dict[str, DataFrame]:
        return {
            name: with_global_row_number(
                self._counts.filter(col("column_name") == name), ["category"], "code"
            )
            for name in self._large
        }

    def table(self) -> DataFrame:
        """Return one row per column and value: column_name, code, category, row_count."""
        code = row_number().over(Window.partitionBy("column_name").orderBy("category"))
        codes_df = union_all(
            [self._small.withColumn("code", code), *self._numbered.values()]
        )
        return codes_df.select(
            "column_name", col("code").cast("int"), "category", "row_count"
        )

    def categories(self) -> dict[str, Categories]:
        """Return each column's categories. Only those that fit in ``LISTED_BYTES`` are collected to the driver."""
        values_by_column: dict[str, list[str | None]] = {
            name: [] for name in self.columns
        }
        for name, value in self._small.select("column_name", "category").collect():
            values_by_column[name].append(value)
        return {
            name: (
                self._tabled(name) if name in self._large else _sort_categories(values)
            )
            for name, values in values_by_column.items()
        }

    def _tabled(self, name: str) -> TabledCategories:
        stats = self._large[name]
        lookup_df = self._numbered[name].select("category", "code")
        return TabledCategories(
            lookup_df, stats.size, stats.table_bytes, stats.has_null
        )


def _sort_categories(values: list[str | None]) -> ListedCategories:
    return ListedCategories(
        tuple(sorted(values, key=lambda value: (value is not None, value)))
    )


def fit_categories(rows: DataFrame, columns: Sequence[str]) -> dict[str, Categories]:
    """Assign codes to the distinct values of each string column in ``columns``."""
    return fit_categories_and_means(rows, columns, ())[0]


def fit_categories_and_means(
    rows: DataFrame, columns: Sequence[str], numeric_exprs: Sequence[Column]
) -> tuple[dict[str, Categories], list[float | None]]:
    """Like :func:`fit_categories`, but also compute the mean of each of ``numeric_exprs`` in the same pass."""
    if not columns:
        return {}, (
            list(rows.agg(*map(avg, numeric_exprs)).first()) if numeric_exprs else []
        )
    dictionary = CategoryDictionary(rows, columns, numeric_exprs)
    return dictionary.categories(), dictionary.means
