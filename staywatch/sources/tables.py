"""Schemas and readers for the input tables and the registry table used to exchange models with other systems."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from staywatch.errors import StoreError
from staywatch.layout import SUBSCRIBER, RecordLayout
from staywatch.operators.categories import ListedCategories
from staywatch.operators.encoding import Encoder
from staywatch.operators.panel import ModelPanel
from staywatch.operators.scoring import ChurnModel, LinearFunction, Sigmoid

SNAPSHOTS = ("initial", "current", "candidate")

EXPORT_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"
PAYLOADS_SCHEMA = "call_id bigint, received_at timestamp_ntz, payload string"


def requests_schema(layout: RecordLayout = SUBSCRIBER) -> str:
    """Return the DDL for raw prediction requests. ``requested_at`` is client time; ``received_at`` is server time."""
    metadata_ddl = "request_id bigint, requested_at timestamp_ntz, received_at timestamp_ntz, caller string"
    return f"{metadata_ddl}, {layout.ddl(with_label=False)}"


def feed_schema(layout: RecordLayout = SUBSCRIBER) -> str:
    """Return the DDL for the labelled daily feed. ``feed_date`` is the event date; ``loaded_at`` is ingestion time."""
    return (
        f"{layout.key} bigint, feed_date date, loaded_at timestamp_ntz, {layout.ddl()}"
    )


def registry_schema(layout: RecordLayout = SUBSCRIBER) -> str:
    """Return the registry DDL: one row per version, with a weight per feature and a category list per text feature."""
    return ", ".join(
        [
            "model_version bigint, run_id string, registered_at timestamp_ntz, intercept double",
            *(f"`w_{name}` double" for name in layout.features),
            *(f"`cats_{name}` array<string>" for name in layout.text_features),
            "total_fill int, sigmoid_a double, sigmoid_b double",
        ]
    )


def models_from_registry(
    registry: DataFrame, layout: RecordLayout = SUBSCRIBER
) -> list[ChurnModel]:
    """Collect the registry as models sorted by version. Its size depends on the models, not on the scored data."""
    return sorted(
        (_model_from_row(row, layout) for row in registry.collect()),
        key=lambda model: model.version,
    )


def _model_from_row(row: Row, layout: RecordLayout) -> ChurnModel:
    categories = {
        name: ListedCategories(tuple(row[f"cats_{name}"]))
        for name in layout.text_features
    }
    return ChurnModel(
        encoder=Encoder(layout, categories, row["total_fill"]),
        linear=LinearFunction(
            row["intercept"], {name: row[f"w_{name}"] for name in layout.features}
        ),
        sigmoid=Sigmoid(row["sigmoid_a"], row["sigmoid_b"]),
        run_id=row["run_id"],
        version=row["model_version"],
        registered_at=row["registered_at"],
    )


class Tables:
    """Reads input tables from a folder, where each is a file or directory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def snapshot(self, name: str) -> DataFrame:
        """Read the 'initial', 'current' or 'candidate' subscriber snapshot. The type of ``total_charges`` varies."""
        return self.read(f"subscribers_{name}")

    def snapshots(self) -> dict[str, DataFrame]:
        return {name: self.snapshot(name) for name in SNAPSHOTS}

    def feed(self) -> DataFrame:
        return self.read("daily_feed", feed_schema())

    def requests(self) -> DataFrame:
        return self.read("score_requests", requests_schema())

    def export_lines(self) -> DataFrame:
        return self.read("export_lines", EXPORT_LINES_SCHEMA)

    @cached_property
    def models(self) -> list[ChurnModel]:
        return models_from_registry(self.read("model_versions", registry_schema()))

    def panel(self) -> ModelPanel:
        return ModelPanel(self.models)

    def latest_model(self) -> ChurnModel:
        if not self.models:
            raise StoreError(f"{self.path('model_versions')} holds no model")
        return self.models[-1]
