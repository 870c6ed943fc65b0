from __future__ import annotations

import os
from pathlib import Path

import pytest

from staywatch.session import build_session
from staywatch.sources.store import ModelStore
from staywatch.sources.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(spark, data_root) -> Tables:
    return Tables(spark, data_root / "sf0.001")


@pytest.fixture
def store(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, tmp_path / "store")


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(set_conf):
    """Disable AQE partition coalescing so that small inputs still span multiple shuffle partitions."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


class Stopped(Exception):
    """Raised to simulate a crash."""


@pytest.fixture
def stop_before(monkeypatch):
    """Patch a method to raise ``Stopped`` once, on the next call that satisfies the optional ``when(*args)``."""

    def inject_failure(target, name: str, when=lambda *args: True) -> None:
        original = getattr(target, name)

        def fail_once(*args, **kwargs):
            if when(*args):
                monkeypatch.setattr(target, name, original)
                raise Stopped(name)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, fail_once)

    return inject_failure
