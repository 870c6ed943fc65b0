"""Shared scratch storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from staywatch.errors import StaywatchError
from staywatch.sources.folder import locate

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _new_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


_scope_folder = ContextVar("scratch_scope", default=_new_name("staywatch"))


def scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise StaywatchError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _local_root()


@functools.cache
def _local_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="staywatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. It is deleted when the enclosing :func:`scratch_scope`, if any, exits."""
    return f"{scratch_root(spark)}/{_scope_folder.get()}/{_new_name(prefix)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory and delete it on exit. DataFrames backed by it must not be used afterwards."""
    scope_name = _new_name("staywatch")
    fs, scope_path = locate(spark, f"{scratch_root(spark)}/{scope_name}")
    token = _scope_folder.set(scope_name)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs.delete(scope_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch Parquet and read it back, so it is computed once and later scans can be pruned."""
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def pin_scan_partitions(rows: DataFrame) -> DataFrame:
    """Pin a file scan's partitioning without copying data. The files must not change while the result is in use.

    Otherwise Spark recomputes the splits on each pass, based on the current config and core count.
    """
    spark = rows.sparkSession
    # Equivalent to ``createDataFrame(rows.rdd, rows.schema)``, but run on the JVM to avoid serializing rows to Python.
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )
