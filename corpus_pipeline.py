"""Build training tokens from raw documents: drop toxic, duplicate and contaminated text, redact secrets, tokenize.

Every stage takes ``(spark, docs, sf_dir)``, processes all input documents, and reads any labels or
benchmark data from the ``sf_dir`` directory. All stages except the last preserve the input columns.
Null text is treated as empty throughout, and empty input produces empty output. Duplicate rows are
processed identically until the second stage deduplicates them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from staywatch.llm.batches import temp_column_name
from staywatch.llm.corpus import Corpus, load_default_tokenizer
from staywatch.llm.decontamination import drop_contaminated
from staywatch.llm.secret_scan import SecretLedger
from staywatch.llm.simhash import drop_near_duplicates
from staywatch.llm.tokenization import encode
from staywatch.llm.toxicity import drop_toxic, fit_toxicity_model
from staywatch.session import build_session
from staywatch.sources.scratch import materialize, scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels in ``sf_dir`` and drop the documents it flags."""
    return drop_toxic(
        docs,
        fit_toxicity_model(*Corpus(spark, sf_dir).training_data("labels", "toxic")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that overlap the benchmark, as text around a leaked question often reveals the answer."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).read("benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` where the text changed."""
    original_col = temp_column_name()
    redacted = SecretLedger(spark, scratch_path(spark, "ledger")).redact(
        docs.withColumn(original_col, col("text"))
    )
    if "n_chars" in docs.columns:
        n_chars = when(col("text") != col(original_col), length("text")).otherwise(
            col("n_chars")
        )
        redacted = redacted.withColumn("n_chars", n_chars)
    return redacted.drop(original_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids`` and ``n_tokens``."""
    return encode(docs, load_default_tokenizer()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).spread("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="where to write the token table; it must not exist yet"
    )
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
