"""Queries that run each corpus operator on a full standard table and return compact, comparable results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from staywatch.llm import quality, toxicity
from staywatch.llm.archive_reader import locate_records, read_records, resolve_revisits
from staywatch.llm.archive_writer import write_packages
from staywatch.llm.corpus import Corpus, held_out, load_default_tokenizer
from staywatch.llm.decontamination import find_contamination
from staywatch.llm.language_id import fit_language_model, identify_language
from staywatch.llm.secret_scan import BASE_RULES, SecretLedger
from staywatch.llm.simhash import near_duplicate_groups
from staywatch.llm.substring_dedup import remove_repeated_passages
from staywatch.llm.tokenization import round_trip
from staywatch.llm.top_k import quantize, top_k
from staywatch.sources.scratch import scratch_path

QUERY_SAMPLE_INTERVAL = 20


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = near_duplicate_groups(Corpus(spark, sf_dir).spread("documents"))
    return groups_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the ``lang`` labels of the training split."""
    corpus = Corpus(spark, sf_dir)
    model = fit_language_model(*corpus.training_data("documents", "lang"))
    predictions_df = identify_language(corpus.spread("documents"), model)
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, plus counts and a digest of base-rule findings."""
    scanned_df = SecretLedger(spark, scratch_path(spark, "ledger")).scan(
        Corpus(spark, sf_dir).spread("documents")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality with a model fitted on the training split."""
    corpus = Corpus(spark, sf_dir)
    model = quality.fit_quality_model(*corpus.training_data("labels", "quality"))
    return _select_predictions(
        quality.score_quality(corpus.spread("documents"), model), quality.THRESHOLD
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic with a model fitted on the training split."""
    corpus = Corpus(spark, sf_dir)
    model = toxicity.fit_toxicity_model(*corpus.training_data("labels", "toxic"))
    return _select_predictions(
        toxicity.score_toxicity(corpus.spread("documents"), model), toxicity.THRESHOLD
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching benchmark items."""
    corpus = Corpus(spark, sf_dir)
    return find_contamination(
        corpus.spread("documents"), corpus.read("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    tokenized_df = round_trip(
        Corpus(spark, sf_dir).spread("documents"), load_default_tokenizer()
    )
    digests = sha2("packed_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return tokenized_df.select("doc_id", "n_tokens", *digests)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then read the packages back and return each page's record metadata."""
    packages = write_packages(
        Corpus(spark, sf_dir).spread("pages"), scratch_path(spark, "archive")
    )
    records_df = resolve_revisits(read_records(locate_records(packages)))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each embedding whose ID is divisible by 20, return the top 20 other embeddings by quantized inner product."""
    vectors_df = quantize(Corpus(spark, sf_dir).read("embeddings"))
    return top_k(
        vectors_df.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors_df
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return total and removed word counts and the remaining text's digest."""
    deduplicated_df = remove_repeated_passages(
        Corpus(spark, sf_dir).spread("documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
