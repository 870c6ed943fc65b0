"""Quality scoring with a sparse ensemble of interpretable rules over text statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staywatch.llm.batches import with_computed_columns, slice_bounds, temp_column_name
from staywatch.llm.rule_ensemble import RuleEnsemble
from staywatch.llm.sampling import Sample, SampleLimit, draw_stratified_sample
from staywatch.llm.text_statistics import STATISTICS, text_statistics

THRESHOLD = 0.7
SAMPLE_LIMIT = SampleLimit(rows=8000, text_bytes=24 * 2**20)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, bound: SampleLimit = SAMPLE_LIMIT
) -> RuleEnsemble:
    """Fit a model on a bounded sample of ``docs (doc_id, text)`` that have a row in ``labels (doc_id, label)``.

    Label 1 means high quality. Print the model to inspect its rules. It predicts the class prior if
    only one class is present, and 0.5 if there are no labels.
    """
    return train(draw_stratified_sample(docs, labels, bound))


def score_quality(
    docs: DataFrame, model: RuleEnsemble, column: str = "score"
) -> DataFrame:
    """Add or replace ``column`` with the probability that the full text is high quality.

    Null text is treated as empty, and duplicate rows get the same score.
    """
    feature_cols = {statistic: temp_column_name() for statistic in STATISTICS}
    features_df = with_computed_columns(
        docs,
        text_statistics,
        ", ".join(f"{name} double" for name in feature_cols.values()),
    )
    score = model.probability(
        {statistic: col(name) for statistic, name in feature_cols.items()}
    )
    return features_df.withColumn(column, score).drop(*feature_cols.values())


def train(sample: Sample) -> RuleEnsemble:
    features = np.empty((len(STATISTICS), len(sample.texts)))
    for batch_slice in slice_bounds(sample.texts):
        features[:, batch_slice] = text_statistics(sample.texts[batch_slice])
    return RuleEnsemble.fit(
        dict(zip(STATISTICS, features)), sample.is_class(1), sample.weights
    )
