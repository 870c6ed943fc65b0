"""The standard corpus tables, their 25% holdout split and the default tokenizer."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from staywatch.errors import StaywatchError
from staywatch.llm.tokenization import Tokenizer
from staywatch.sources.folder import locate
from staywatch.sources.tables import Tables

FOLDS, HELD_OUT_FOLD = 4, 2
TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
TOKENIZER_FILE = "word_bpe_49k.json"
# Spark's minimum file split size. Scanning a table with less than this per core leaves cores idle.
SMALLEST_SPLIT_BYTES = 4 * 2**20


def held_out() -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training. Depends only on ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD


def load_default_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the word-level tokenizer from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise StaywatchError(
            f"set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {TOKENIZER_FILE}"
        )
    return Tokenizer.from_file(Path(folder) / TOKENIZER_FILE)


class Corpus(Tables):
    """A folder with the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``."""

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if it is too small for the scan to use all cores."""
        num_cores = self.spark.sparkContext.defaultParallelism
        fs, path = locate(self.spark, self.path(name))
        is_small = (
            fs.getContentSummary(path).getLength() < num_cores * SMALLEST_SPLIT_BYTES
        )
        return self.read(name).repartition(num_cores) if is_small else self.read(name)

    def training_data(
        self, label_table: str, label_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the documents and their labels from ``label_table``, excluding labels in the holdout fold."""
        labels = (
            self.read(label_table)
            .filter(~held_out())
            .select("doc_id", col(label_col).alias("label"))
        )
        return self.read("documents"), labels
