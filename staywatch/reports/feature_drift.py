"""Feature drift reports comparing two snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    try_element_at,
    when,
)

from staywatch.errors import TrainingError
from staywatch.functions import psi
from staywatch.functions.literals import array_literal
from staywatch.functions.numbers import cast_to_double, truncate_to_int
from staywatch.layout import SUBSCRIBER, RecordLayout
from staywatch.operators.distances import sample_distances
from staywatch.operators.encoding import Encoder
from staywatch.operators.lookup import fill_missing_groups
from staywatch.operators.metrics import roc_auc
from staywatch.operators.scoring import ChurnModel, LinearFunction
from staywatch.operators.split import TEST, TRAIN, exact_split
from staywatch.operators.stability import (
    psi_bin_table,
    union_samples,
    aggregate_bin_counts,
    psi_summary,
    pooled_histograms,
)
from staywatch.session import run_concurrently
from staywatch.sources.local import create_local_df
from staywatch.sources.scratch import materialize


def _feature_names_df(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return create_local_df(
        df.sparkSession, [(name,) for name in features], "feature string"
    )


def numeric_psi(
    baseline: DataFrame, candidate: DataFrame, layout: RecordLayout = SUBSCRIBER
) -> DataFrame:
    """Compute the PSI of each numeric feature, preprocessed as for the model but with nulls skipped, not imputed."""
    features = layout.numeric_features

    def unpivot_features(snapshot: DataFrame) -> DataFrame:
        casts = {
            name: cast_to_double(snapshot, name) for name in layout.required_features
        }
        casts[layout.total] = truncate_to_int(snapshot, layout.total).cast("double")
        return snapshot.withColumns(casts).unpivot([], features, "feature", "value")

    psi_df = psi_summary(
        pooled_histograms(
            unpivot_features(baseline),
            unpivot_features(candidate),
            "value",
            ["feature"],
        ),
        ["feature"],
    )
    report_df = fill_missing_groups(
        _feature_names_df(baseline, features),
        psi_df,
        ["feature"],
        ["baseline_rows", "candidate_rows"],
    )
    return report_df.fillna({"drifted": False})


def numeric_distances(
    baseline: DataFrame, candidate: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute exact Kolmogorov-Smirnov and Wasserstein distances for each numeric feature, skipping missing values."""

    def unpivot_features(snapshot: DataFrame) -> DataFrame:
        numeric_df = snapshot.withColumns(
            {name: cast_to_double(snapshot, name) for name in features}
        )
        return numeric_df.unpivot([], list(features), "feature", "value")

    distances_df = sample_distances(
        unpivot_features(baseline), unpivot_features(candidate), "value", ["feature"]
    )
    return fill_missing_groups(
        _feature_names_df(baseline, features),
        distances_df,
        ["feature"],
        ["baseline_rows", "candidate_rows"],
    )


def quantile_psi(
    baseline: DataFrame,
    candidate: DataFrame,
    features: Sequence[str],
    num_bins: int = psi.DEFAULT_BINS,
    accuracy: int = 5000,
) -> DataFrame:
    """Compute per-bin PSI terms for numeric features, using the baseline's approximate quantiles as bin edges.

    Unlike equal-width bins, quantile bins are robust to outliers. Each edge has a relative rank error
    of at most 1 / ``accuracy``; the counts are exact for the returned edges.
    """
    baseline_df = baseline.withColumns(
        {name: cast_to_double(baseline, name) for name in features}
    )
    candidate_df = candidate.withColumns(
        {name: cast_to_double(candidate, name) for name in features}
    )
    probabilities = [i / num_bins for i in range(1, num_bins)]
    quantiles = baseline_df.agg(
        *(percentile_approx(name, probabilities, accuracy) for name in features)
    ).first()
    edges = {name: values or [] for name, values in zip(features, quantiles)}
    binned_df = union_samples(baseline_df, candidate_df, features).withColumns(
        {
            name: when(isnotnull(name), psi.bin_by_edges(name, edges[name]))
            for name in features
        }
    )
    histograms_df = aggregate_bin_counts(
        binned_df.unpivot("is_candidate", list(features), "feature", "bin_no"),
        ["feature"],
        num_bins,
    )
    edges_map = map_from_arrays(
        array_literal(features, "string"),
        array_literal(edges.values(), "array<double>"),
    )
    upper_edge = try_element_at(edges_map[col("feature")], "bin_no").alias("upper_edge")
    psi_df = psi_bin_table(histograms_df).dropna(subset="psi_term")
    return psi_df.select(
        "feature", "bin_no", upper_edge, "baseline_rows", "candidate_rows", "psi_term"
    )


def category_psi(
    baseline: DataFrame, candidate: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the PSI of categorical columns, with one bin per value in either snapshot, including null."""
    unpivoted_df = union_samples(baseline, candidate, columns).unpivot(
        "is_candidate", list(columns), "feature", "category"
    )
    baseline_count, candidate_count = run_concurrently(
        baseline.sparkSession, baseline.count, candidate.count
    )
    proportions_df = unpivoted_df.groupBy("feature", "category").agg(
        psi.smoothed_proportion(
            count_if(~col("is_candidate")), lit(baseline_count)
        ).alias("p"),
        psi.smoothed_proportion(count_if("is_candidate"), lit(candidate_count)).alias(
            "q"
        ),
    )
    psi_df = proportions_df.groupBy("feature").agg(
        count("*").alias("categories"),
        F.sum(psi.psi_term(col("p"), col("q"))).alias("psi"),
    )
    report_df = fill_missing_groups(
        _feature_names_df(baseline, columns), psi_df, ["feature"], ["categories"]
    )
    return report_df.withColumn("drifted", psi.is_drifted(col("psi")))


def margin_shifts(
    baseline: DataFrame, candidate: DataFrame, model: ChurnModel
) -> DataFrame:
    """Decompose the change in the model's mean margin into per-feature contributions."""
    spark = baseline.sparkSession
    baseline_means, candidate_means = run_concurrently(
        spark,
        lambda: model.encoder.means(baseline),
        lambda: model.encoder.means(candidate),
    )
    rows = [
        (name, weight, baseline_means[name], candidate_means[name])
        for name, weight in model.linear.weights.items()
    ]
    means_df = create_local_df(
        spark,
        rows,
        "feature string, weight double, baseline_mean double, candidate_mean double",
    )
    return means_df.withColumn(
        "margin_shift", col("weight") * (col("candidate_mean") - col("baseline_mean"))
    )


def detect_drift_with_classifier(
    current: DataFrame, candidate: DataFrame, encoder: Encoder
) -> DataFrame:
    """Detect multivariate drift by training a logistic regression to predict each row's source snapshot.

    Returns ``p_candidate`` for each complete test row, with the overall ``roc_auc`` repeated on every row.
    An AUC near 0.5 indicates that no linear combination of the features has drifted.
    """
    spark = current.sparkSession
    layout = encoder.layout

    def encode_snapshot(name: str, snapshot: DataFrame) -> DataFrame:
        split_col = exact_split(snapshot, layout.key).column()
        return encoder.transform(
            snapshot.filter(layout.is_complete()),
            lit(name).alias("snapshot"),
            layout.key,
            split_col,
        )

    current_df, candidate_df = run_concurrently(
        spark,
        lambda: encode_snapshot("current", current),
        lambda: encode_snapshot("candidate", candidate),
    )
    combined_df = materialize(current_df.unionByName(candidate_df))
    is_candidate = col("snapshot") == "candidate"
    train_df = combined_df.filter(col("split") == TRAIN).withColumn(
        "label", is_candidate.cast("int")
    )
    if (
        train_df.filter(is_candidate).isEmpty()
        or train_df.filter(~is_candidate).isEmpty()
    ):
        raise TrainingError("both snapshots need complete training rows")
    assembler = VectorAssembler(inputCols=layout.features, outputCol="features")
    classifier = LogisticRegression(tol=1e-5).fit(assembler.transform(train_df))
    log_odds = LinearFunction(
        classifier.intercept,
        dict(zip(layout.features, classifier.coefficients.toArray())),
    )
    predictions_df = combined_df.filter(col("split") == TEST).select(
        "snapshot", layout.key, (1 / (1 + exp(-log_odds.margin()))).alias("p_candidate")
    )
    auc_input_df = predictions_df.select(
        col("p_candidate").alias("margin"), is_candidate.alias("churned")
    )
    return predictions_df.withColumn(
        "roc_auc", lit(roc_auc(auc_input_df).first().roc_auc).cast("double")
    )
