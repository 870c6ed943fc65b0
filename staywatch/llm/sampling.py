"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    when,
    xxhash64,
)

from staywatch.errors import TrainingError
from staywatch.sources.scratch import materialize

MAX_CLASSES = 1000
# Texts larger than this fraction of the byte limit are excluded so that they cannot dominate the sample.
MAX_TEXT_FRACTION = 1 / 16
# With a rank cutoff of twice the row limit plus this margin, the probability of an underfilled sample is below 1e-40.
EXTRA_SAMPLING_ROUNDS = 200


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text bytes for a sample. Texts are never truncated."""

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class Sample:
    """Sampled texts in a deterministic pseudorandom order. ``labels`` are indices into the sorted ``classes``.

    ``shares`` are the class proportions across all labelled rows; rare classes are overrepresented in the sample.
    """

    texts: pa.Array
    labels: np.ndarray
    classes: list
    shares: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """Per-row sample weights that sum to one and restore the original class proportions."""
        return (self.shares / np.bincount(self.labels, minlength=len(self.classes)))[
            self.labels
        ]

    def is_class(self, label) -> np.ndarray:
        return np.array([class_label == label for class_label in self.classes], bool)[
            self.labels
        ]


def draw_stratified_sample(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> Sample:
    """Sample the ``docs (doc_id, text)`` that have a row in ``labels (doc_id, label)``, up to ``limit``.

    Classes are sampled roughly round-robin, so common classes are downsampled before rare ones. IDs are
    selected first and then broadcast, so texts are scanned once and only the selected ones are shuffled.
    Null IDs and labels are ignored, and null text is treated as empty. Rows are deduplicated by ID,
    keeping the maximum label and text.
    """
    spark = docs.sparkSession
    valid_labels_df = labels.dropna(subset=["doc_id", "label"]).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    labelled_df = materialize(
        valid_labels_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    class_sizes = dict(
        labelled_df.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    )
    if len(class_sizes) > MAX_CLASSES:
        raise TrainingError(f"the labels have more than {MAX_CLASSES} different values")

    # A uniform random value times the class size gives the row's expected rank within its class.
    class_size = coalesce(
        *(when(col("label") == label, size) for label, size in class_sizes.items()),
        lit(0),
    )
    ranked_df = labelled_df.withColumn(
        "turn", (xxhash64("doc_id") / 2.0**64 + 0.5) * class_size
    )
    # Without this prefilter, the final top-k task would receive a full top-k list from every partition.
    candidates_df = ranked_df.filter(
        col("turn") < 2 * limit.rows + EXTRA_SAMPLING_ROUNDS
    )
    selected_df = spark.createDataFrame(
        candidates_df.orderBy("turn", "doc_id").limit(limit.rows).toArrow()
    )
    texts_df = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(selected_df), "doc_id"
    )
    size_filtered_df = texts_df.filter(
        octet_length("text") <= limit.text_bytes * MAX_TEXT_FRACTION
    )
    deduplicated_df = materialize(
        size_filtered_df.groupBy(*selected_df.columns).agg(F.max("text").alias("text"))
    )

    lengths = (
        deduplicated_df.select("turn", octet_length("text").alias("bytes"))
        .toArrow()
        .sort_by("turn")
    )
    over_limit_ranks = lengths["turn"].to_numpy()[
        np.cumsum(lengths["bytes"].to_numpy()) > limit.text_bytes
    ]
    sample_df = deduplicated_df.filter(
        col("turn") < float(over_limit_ranks.min(initial=np.inf))
    )
    table = (
        sample_df.withColumn("order", xxhash64(lit("order"), "doc_id"))
        .toArrow()
        .sort_by("order")
    )

    classes, label_indices = np.unique(table["label"].to_numpy(), return_inverse=True)
    counts = np.array([class_sizes[label] for label in classes], float)
    return Sample(
        table["text"].combine_chunks(),
        label_indices,
        classes.tolist(),
        counts / max(counts.sum(), 1),
    )
