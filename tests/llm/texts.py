"""Helpers for building small DataFrames of synthetic text for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staywatch.sources.local import create_local_df

# Intermediate and output column names used by the operators.
CLASHING_NAMES = (
    "score label row count fingerprint component_id blob findings spans item_ids n_hit n_words ranges text_hash "
    "digest first_id payload place handle due turn rank vector token_ids lang_pred letter_share"
).split()


def make_random_text(
    seed: int, word_count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(word_count)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with null, empty, blank, short, non-Latin and very long text.

    Also includes a duplicate row, a duplicate ID and a null ID.
    """
    texts = [
        None,
        "",
        " \t\r\n",
        "a",
        "12 + 34",
        "Ünï ÇÖDÉ 語 😀 x\x00y",
        make_random_text(1, 60_000),
        "x" * 100_000,
        "go " * 3000,
    ]
    return [
        *enumerate(texts, 100),
        (200, make_random_text(2, 80)),
        (200, make_random_text(2, 80)),
        (200, make_random_text(3, 80)),
        (None, make_random_text(4, 80)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("kept") for name in CLASHING_NAMES if name not in df.columns}
    )


def make_labelled_dfs(
    spark: SparkSession, examples: list[tuple], label_type: str = "int"
) -> tuple[DataFrame, DataFrame]:
    """Build document and label DataFrames from ``(text, label)`` pairs."""
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    df = create_local_df(spark, rows, f"doc_id bigint, text string, label {label_type}")
    return df.drop("label"), df.drop("text")
