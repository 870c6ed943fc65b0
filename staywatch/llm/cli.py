"""Run one corpus operator on Parquet tables. Documents have doc_id and text; labels have doc_id and a label column."""

from __future__ import annotations

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staywatch.errors import StaywatchError
from staywatch.llm import (
    decontamination,
    language_id,
    quality,
    simhash,
    substring_dedup,
    tokenization,
    toxicity,
)
from staywatch.llm.archive_reader import locate_records, read_records
from staywatch.llm.archive_writer import write_packages
from staywatch.llm.secret_scan import SecretLedger
from staywatch.llm.top_k import quantize, top_k
from staywatch.session import build_session
from staywatch.sources.folder import Folder
from staywatch.sources.scratch import scratch_scope


def drop_near_duplicates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(
        spark.read.parquet(args.documents), max_distance=args.max_distance
    )


def cut_repeats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove the passages that an earlier document has too."""
    return substring_dedup.remove_repeated_passages(
        spark.read.parquet(args.documents), args.window
    )


def decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop the documents that quote a benchmark (item_id, text)."""
    operator = (
        decontamination.cut_leaks if args.cut else decontamination.drop_contaminated
    )
    return operator(
        spark.read.parquet(args.documents),
        spark.read.parquet(args.benchmark),
        args.window,
    )


def scan_secrets(spark: SparkSession, args: Namespace) -> DataFrame:
    """List where each document has secrets. Contents that the ledger knows are not scanned again."""
    ledger = SecretLedger(spark, args.ledger)
    return (ledger.redact if args.redact else ledger.scan)(
        spark.read.parquet(args.documents), args.key
    )


def identify_language(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn languages from the labelled documents, and predict that of every document."""
    docs, labels = _read_labelled_documents(spark, args)
    return language_id.identify_language(
        docs, language_id.fit_language_model(docs, labels)
    )


def score_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn quality from the labelled documents (1 is good), and score every document."""
    docs, labels = _read_labelled_documents(spark, args)
    return quality.score_quality(docs, quality.fit_quality_model(docs, labels))


def score_toxicity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn toxicity from the labelled documents (1 is toxic), and score every document."""
    docs, labels = _read_labelled_documents(spark, args)
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))


def encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add each document's token ids under a byte-level BPE vocabulary in tokenizer.json format."""
    return tokenization.encode(
        spark.read.parquet(args.documents),
        tokenization.Tokenizer.from_file(args.vocabulary),
    )


def decode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the text that each row's token_ids stand for."""
    return tokenization.decode(
        spark.read.parquet(args.tokens),
        tokenization.Tokenizer.from_file(args.vocabulary),
    )


def write_archives(spark: SparkSession, args: Namespace) -> None:
    """Archive pages (page_id, url, html) as WARC records in ZIP packages, listed in the table TARGET/packages."""
    write_packages(spark.read.parquet(args.pages), args.target)


def read_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the records of the ZIP packages whose addresses a table has in its column package."""
    ranges = locate_records(spark.read.parquet(args.packages))
    return read_records(
        ranges.filter(col("url").rlike(args.urls)) if args.urls else ranges
    )


def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find each query's highest quantised inner products. Both tables have vec_id and embedding."""
    return top_k(
        quantize(spark.read.parquet(args.queries)),
        quantize(spark.read.parquet(args.candidates)),
        args.k,
    )


def _read_labelled_documents(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    labels = spark.read.parquet(args.labels).select(
        "doc_id", col(args.label).alias("label")
    )
    return spark.read.parquet(args.documents), labels


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m staywatch.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, inputs: str) -> Callable:
        """Add a command that takes the given inputs and a target, and return the function that adds its options."""
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for location in inputs.split():
            added.add_argument(location, metavar=location.upper())
        added.add_argument(
            "target",
            metavar="TARGET",
            help="where to write the result; it must not exist yet",
        )
        return added.add_argument

    option = command(drop_near_duplicates, "documents")
    option(
        "--max-distance",
        type=int,
        choices=range(simhash.MAX_DISTANCE + 1),
        default=simhash.MAX_DISTANCE,
    )
    option = command(cut_repeats, "documents")
    option(
        "--window",
        type=int,
        default=substring_dedup.WINDOW_WORDS,
        help="words in the shortest passage",
    )
    option = command(decontaminate, "documents benchmark")
    option(
        "--window",
        type=int,
        default=decontamination.WINDOW_WORDS,
        help="words that make a quotation",
    )
    option(
        "--cut",
        action="store_true",
        help="keep the documents and cut out just the quotations",
    )
    option = command(scan_secrets, "documents ledger")
    option(
        "--key",
        nargs="+",
        default=["doc_id"],
        help="columns that name a text, such as path and revision",
    )
    option(
        "--redact",
        action="store_true",
        help="write the documents with their secrets replaced",
    )
    for run, label in (
        (identify_language, "lang"),
        (score_quality, "quality"),
        (score_toxicity, "toxic"),
    ):
        command(run, "documents labels")(
            "--label", default=label, help="the column of LABELS (default: %(default)s)"
        )
    command(encode, "documents vocabulary")
    command(decode, "tokens vocabulary")
    command(write_archives, "pages")
    command(read_archives, "packages")(
        "--urls", help="fetch only the records whose url matches this pattern"
    )
    command(search, "queries candidates")(
        "-k", type=int, default=20, help="results per query"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if Folder(spark, args.target).exists():
            raise StaywatchError(f"{args.target} exists already")
        with scratch_scope(spark):
            if (result := args.run(spark, args)) is not None:
                result.write.parquet(args.target)
    except StaywatchError as error:
        print(f"staywatch: {error}", file=sys.stderr)
        return 1
    return 0
