"""Queries that encode, split and perturb snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywatch.layout import SUBSCRIBER
from staywatch.operators.encoding import encode_with_audit
from staywatch.operators.perturbation import Perturbation, perturb
from staywatch.operators.split import stable_split
from staywatch.plans.preparation import (
    write_dictionary,
    write_encoded,
    write_perturbed,
    write_splits,
)
from staywatch.reports import data_quality
from staywatch.sources.scratch import scratch_path
from staywatch.sources.tables import Tables


def prepare_current(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the current snapshot as an all-numeric table."""
    return write_encoded(
        spark,
        Tables(spark, folder).path("subscribers_current"),
        scratch_path(spark, "encoded"),
    )


def prepare_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the candidate snapshot as an all-numeric table, refitting the category codes and imputation mean."""
    return write_encoded(
        spark,
        Tables(spark, folder).path("subscribers_candidate"),
        scratch_path(spark, "encoded"),
    )


def prepare_fractional(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the initial snapshot with zero-based category codes, preserving fractional values.

    Missing numeric values are imputed with the mean of ``total_charges``.
    """
    source_path = Tables(spark, folder).path("subscribers_initial")
    return write_encoded(
        spark, source_path, scratch_path(spark, "encoded"), fractional=True
    )


def prepare_with_saved_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the candidate with the latest model's saved encoder, so new categories cannot shift existing codes."""
    tables = Tables(spark, folder)
    return encode_with_audit(
        tables.snapshot("candidate"), tables.latest_model().encoder
    )


def category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the code and frequency of each category in the current snapshot."""
    return write_dictionary(
        spark,
        Tables(spark, folder).path("subscribers_current"),
        scratch_path(spark, "dictionary"),
    )


def code_shift_report(spark: SparkSession, folder: str) -> DataFrame:
    """List the categories that the live model would misinterpret if the encoder were refitted on the candidate."""
    tables = Tables(spark, folder)
    return data_quality.code_shifts(
        tables.snapshot("current"), tables.snapshot("candidate")
    )


def unseen_category_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily rate of requests with categories unseen by the latest model."""
    tables = Tables(spark, folder)
    return data_quality.unseen_categories_by_day(
        tables.requests(), tables.latest_model().encoder
    )


def split_and_write(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the current snapshot and write it with an exact 80/20 train/test split."""
    return write_splits(
        spark,
        Tables(spark, folder).path("subscribers_current"),
        scratch_path(spark, "splits"),
    ).rows


def split_growing_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Assign feed rows to an approximate 80/20 train/test split that stays stable as new rows arrive."""
    feed_keys_df = (
        Tables(spark, folder).feed().select(SUBSCRIBER.key, "feed_date").distinct()
    )
    return feed_keys_df.select("*", stable_split(SUBSCRIBER.key))


def perturb_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write a deterministically perturbed copy of the initial snapshot as a candidate."""
    return write_perturbed(
        spark,
        Tables(spark, folder).path("subscribers_initial"),
        scratch_path(spark, "candidate"),
    )


def perturb_features_biased(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly perturb the initial snapshot with an upward bias, leaving the identifier and label unchanged."""
    perturbation = Perturbation(
        bias=1.0, exclude=(SUBSCRIBER.identifier, SUBSCRIBER.label), portable=False
    )
    return perturb(
        Tables(spark, folder).snapshot("initial"), SUBSCRIBER.key, perturbation
    )
