from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus_folder):
    """Return a function that reads the given columns of a sample table as row tuples."""

    def read_rows(table: str, *columns: str) -> list[tuple]:
        return list(
            zip(
                *pq.read_table(
                    f"{corpus_folder}/{table}.parquet", columns=list(columns)
                )
                .to_pydict()
                .values()
            )
        )

    return read_rows


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])
