"""Serialization of encoders and models as JSON documents, with Parquet parts for large category tables."""

from __future__ import annotations

from dataclasses import asdict

from staywatch.layout import RecordLayout
from staywatch.operators.categories import (
    Categories,
    ListedCategories,
    TabledCategories,
)
from staywatch.operators.encoding import Encoder
from staywatch.operators.scoring import ChurnModel, LinearFunction, Sigmoid
from staywatch.sources.folder import Folder


def save_model(folder: Folder, model: ChurnModel) -> dict:
    """Write the model's large tables to ``folder``, and return the document that :func:`load_model` needs."""
    return {
        "run_id": model.run_id,
        "linear": asdict(model.linear),
        "sigmoid": asdict(model.sigmoid),
        "encoder": save_encoder(folder, model.encoder),
    }


def load_model(folder: Folder, document: dict) -> ChurnModel:
    encoder = load_encoder(folder, document["encoder"])
    return ChurnModel(
        encoder,
        LinearFunction(**document["linear"]),
        Sigmoid(**document["sigmoid"]),
        document["run_id"],
    )


def save_encoder(folder: Folder, encoder: Encoder) -> dict:
    return {
        "layout": asdict(encoder.layout),
        "total_fill": encoder.total_fill,
        "categories": {
            name: _save_categories(folder, categories)
            for name, categories in encoder.categories.items()
        },
    }


def load_encoder(folder: Folder, document: dict) -> Encoder:
    layout_dict = document["layout"]
    layout = RecordLayout(
        **{**layout_dict, "fields": tuple(map(tuple, layout_dict["fields"]))}
    )
    categories = {
        name: _load_categories(folder, spec)
        for name, spec in document["categories"].items()
    }
    return Encoder(layout, categories, document["total_fill"])


def _save_categories(folder: Folder, categories: Categories) -> dict:
    if isinstance(categories, ListedCategories):
        return {"values": categories.values}
    part = folder.write_part(categories.table, "categories")
    return {
        "part": part,
        "size": categories.size,
        "table_bytes": categories.table_bytes,
        "has_null": categories.has_null,
    }


def _load_categories(folder: Folder, spec: dict) -> Categories:
    if "values" in spec:
        return ListedCategories(tuple(spec["values"]))
    return TabledCategories(
        folder.read_parts(spec["part"]),
        spec["size"],
        spec["table_bytes"],
        spec["has_null"],
    )
