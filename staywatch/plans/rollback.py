"""Roll back a published model version and correct the predictions it served."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from staywatch.operators.scoring import ChurnModel
from staywatch.sources.local import create_local_df
from staywatch.sources.outputs import ensure_no_path_overlap, overwrite_table
from staywatch.sources.store import ModelStore
from staywatch.sources.tables import requests_schema
from staywatch.streaming.batch_tables import BatchTable
from staywatch.streaming.serving import ANSWER_SCHEMA

_CORRECTIONS_SCHEMA = (
    "request_id bigint, customer_id string, withdrawn_version bigint, served_prediction string, served_p_stay double, "
    "model_version bigint, run_id string, prediction string, p_stay double, changed boolean"
)


def roll_back(
    spark: SparkSession,
    version: int,
    store_path: str,
    requests_path: str,
    log_path: str,
    target: str,
) -> DataFrame:
    """Withdraw ``version`` and overwrite ``target`` with corrections for the predictions it served.

    ``log_path`` is the service's response log, which is not modified. The job is idempotent: a rerun
    registers nothing new and writes the same corrections. If there is no earlier model, the output is empty.
    """
    ensure_no_path_overlap(spark, target, store_path, requests_path, log_path)
    store = ModelStore(spark, store_path)
    restored_version = store.withdraw(version) if store.versions() else None
    if restored_version is None:
        return overwrite_table(create_local_df(spark, [], _CORRECTIONS_SCHEMA), target)
    model = store.load(restored_version)
    responses_df = BatchTable(
        spark, log_path, f"request_id bigint, {ANSWER_SCHEMA}"
    ).read()
    withdrawn_df = responses_df.filter(col("model_version") == version)
    requests_df = spark.read.schema(requests_schema(model.layout)).parquet(
        str(requests_path)
    )
    return overwrite_table(build_corrections(withdrawn_df, requests_df, model), target)


def build_corrections(
    responses_df: DataFrame, requests_df: DataFrame, model: ChurnModel
) -> DataFrame:
    """Return one row per scored request in ``responses_df``, comparing the served prediction with that of ``model``."""
    served_df = responses_df.filter(col("status") == "scored").select(
        "request_id",
        col("model_version").alias("withdrawn_version"),
        col("prediction").alias("served_prediction"),
        col("p_stay").alias("served_p_stay"),
    )
    # Score before the join, because scoring is cheaper than shuffling the feature columns.
    rescored_df = model.score(requests_df).select(
        "request_id", model.layout.identifier, "prediction", "p_stay"
    )
    joined_df = served_df.distinct().join(rescored_df.distinct(), "request_id")
    return joined_df.select(
        "request_id",
        model.layout.identifier,
        *served_df.columns[1:],
        model.version_column(),
        lit(model.run_id).alias("run_id"),
        "prediction",
        "p_stay",
        (~col("prediction").eqNullSafe(col("served_prediction"))).alias("changed"),
    )
