"""Encode raw records as numeric features. Fit and transform are separate, so a model can persist its encoder."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit

from staywatch.functions.numbers import cast_to_double, clean_number, truncate_to_int
from staywatch.layout import SUBSCRIBER, RecordLayout
from staywatch.operators.categories import (
    UNSEEN_CODE,
    Categories,
    fit_categories_and_means,
    text_columns,
)


@dataclass(frozen=True)
class Encoder:
    """A fitted encoder: category codes for string columns, and the integer used to impute missing totals."""

    layout: RecordLayout
    categories: Mapping[str, Categories]
    total_fill: int | None

    def expressions(self, df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return ``df`` with any lookup tables joined, and each column's encoding expression, in layout order."""
        layout = self.layout
        encoded_cols = {
            name: clean_number(df, name) for name in layout.required_features
        }
        encoded_cols[layout.total] = coalesce(
            truncate_to_int(df, layout.total), lit(self.total_fill)
        )
        for name, categories in self.categories.items():
            df, encoded_cols[name] = categories.encode(df, name, f"_code_{name}")
        return df, {
            name: encoded_cols[name] for name in layout.columns if name in encoded_cols
        }

    def transform(self, df: DataFrame, *keep: str | Column) -> DataFrame:
        """Select the ``keep`` columns (default: the row key), then the encoded columns, excluding the identifier."""
        df, encoded_cols = self.expressions(df)
        return df.select(
            *(keep or [self.layout.key]),
            *(expr.alias(name) for name, expr in encoded_cols.items()),
        )

    def means(self, df: DataFrame) -> dict[str, float | None]:
        """Return the mean of each encoded feature over the complete records."""
        encoded_df = self.transform(df.filter(self.layout.is_complete()))
        return (
            encoded_df.agg(*(avg(name).alias(name) for name in self.layout.features))
            .first()
            .asDict()
        )

    def for_features(self) -> Encoder:
        """Return a copy of this encoder without the label, which prediction requests do not include."""
        return replace(
            self,
            categories={
                name: self.categories[name] for name in self.layout.text_features
            },
        )


def fit_encoder(df: DataFrame, layout: RecordLayout = SUBSCRIBER) -> Encoder:
    """Fit category codes for the layout's string columns on ``df``, and use the truncated mean to impute totals."""
    categories, mean = _fit_categories_and_mean(
        df, layout, truncate_to_int(df, layout.total)
    )
    return Encoder(layout, categories, None if mean is None else math.trunc(mean))


def encode_with_audit(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Apply a fitted encoder, adding each row's count of unseen categories and whether its total was imputed."""
    layout = encoder.layout
    is_imputed = truncate_to_int(df, layout.total).isNull().alias("total_filled")
    unseen_count = sum(
        ((col(name) == UNSEEN_CODE).cast("int") for name in layout.text_features),
        lit(0),
    )
    return encoder.transform(df, layout.key, is_imputed).select(
        layout.key,
        *layout.features,
        unseen_count.alias("unseen_features"),
        "total_filled",
    )


def encode_fractional(df: DataFrame, layout: RecordLayout = SUBSCRIBER) -> DataFrame:
    """Apply the alternative encoding: no truncation, all numeric nulls imputed with the mean total, 0-based codes.

    Null strings are encoded as -1 rather than treated as a category.
    """
    categories, mean = _fit_categories_and_mean(
        df, layout, cast_to_double(df, layout.total)
    )
    encoded_cols = {
        name: coalesce(cast_to_double(df, name), lit(mean))
        for name in layout.numeric_features
    }
    for name, column_categories in categories.items():
        df, code = column_categories.encode(df, name, f"_code_{name}")
        encoded_cols[name] = code - (2 if column_categories.has_null else 1)
    return df.select(
        layout.key,
        *(
            encoded_cols[name].alias(name)
            for name in layout.columns
            if name in encoded_cols
        ),
    )


def _fit_categories_and_mean(
    df: DataFrame, layout: RecordLayout, total: Column
) -> tuple[dict[str, Categories], float | None]:
    categorical_cols = text_columns(
        df.select(*layout.columns), excluding=[layout.identifier, layout.total]
    )
    categories, (mean,) = fit_categories_and_means(df, categorical_cols, [total])
    return categories, mean
