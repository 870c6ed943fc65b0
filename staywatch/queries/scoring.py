"""Batch scoring queries and the retention reports built on their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywatch.operators.cutoffs import gains_table
from staywatch.plans.batch_scoring import write_scores
from staywatch.queries.workspace import new_store
from staywatch.reports import model_quality, retention
from staywatch.sources.local import create_local_df
from staywatch.sources.scratch import scratch_path
from staywatch.sources.tables import Tables

_FLIPS_SCHEMA = (
    "row_id bigint, customer_id string, old_version bigint, new_version bigint, "
    "old_prediction string, new_prediction string, old_p_stay double, new_p_stay double"
)


def score_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Score every candidate record with the latest model and write the results to a table."""
    tables = Tables(spark, folder)
    store = new_store(spark, [tables.latest_model()])
    return write_scores(
        spark,
        tables.path("subscribers_candidate"),
        store.path,
        scratch_path(spark, "scores"),
    )


def rank_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank current subscribers by churn risk, highest first."""
    tables = Tables(spark, folder)
    return retention.risk_ranking(tables.snapshot("current"), tables.latest_model())


def prediction_flips(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidate records whose prediction differs between the previous and latest model versions."""
    tables = Tables(spark, folder)
    if len(tables.models) < 2:
        return create_local_df(spark, [], _FLIPS_SCHEMA)
    return model_quality.prediction_flips(
        tables.snapshot("candidate"), *tables.models[-2:]
    )


def gains_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative gains and lift by churn risk decile for the candidate snapshot."""
    tables = Tables(spark, folder)
    model = tables.latest_model()
    gains = gains_table(
        model.score_usable(tables.snapshot("candidate")), model.layout.key, parts=10
    )
    return gains.withColumnRenamed("part", "decile")


def top_risk_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Build a call list of the 100 active customers with the highest churn risk in each market."""
    tables = Tables(spark, folder)
    return retention.call_lists(tables.snapshot("candidate"), tables.latest_model())


def revenue_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute expected churners and monthly revenue loss by market and contract, with subtotals."""
    tables = Tables(spark, folder)
    return retention.revenue_at_risk(
        tables.snapshot("candidate"), tables.latest_model()
    )


def score_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three feature contributions to each predicted churner's score."""
    tables = Tables(spark, folder)
    return retention.churn_reasons(tables.snapshot("candidate"), tables.latest_model())


def survival_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Kaplan-Meier survival curves over months of tenure for each contract type."""
    return retention.survival_curves(Tables(spark, folder).snapshot("current"))
