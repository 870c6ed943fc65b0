"""Temporary model stores for queries that run a job end to end."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from staywatch.operators.scoring import ChurnModel
from staywatch.sources.scratch import scratch_path
from staywatch.sources.store import ModelStore


def new_store(spark: SparkSession, models: Iterable[ChurnModel] = ()) -> ModelStore:
    """Create a model store in a scratch directory and import the given registered models."""
    store = ModelStore(spark, scratch_path(spark, "store"))
    store.import_models(models)
    return store
