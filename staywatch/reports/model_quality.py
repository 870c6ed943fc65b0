"""Evaluation reports for stored models on labelled records."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    last,
    lit,
    sqrt,
    struct,
    to_date,
    when,
)

from staywatch.functions.psi import bin_by_edges
from staywatch.operators.calibration import fit_sigmoids
from staywatch.operators.cutoffs import best_f1_thresholds
from staywatch.operators.lookup import fill_missing_groups
from staywatch.operators.metrics import (
    accuracy,
    approximate_roc_auc,
    is_correct,
    safe_divide,
    roc_auc,
)
from staywatch.operators.panel import ModelPanel
from staywatch.operators.scoring import ChurnModel, predicted_label
from staywatch.operators.selection import latest_per_key
from staywatch.sources.local import create_local_df

# Critical value for a two-sided test at the 1% significance level.
CRITICAL_Z_SCORE = 2.576


def confusion_matrix(records: DataFrame, model: ChurnModel) -> DataFrame:
    """Return all four confusion matrix cells, with each cell's count and share of its true class."""
    layout = model.layout
    keys = [layout.label, "prediction"]
    label_pairs = product([layout.churned, layout.stayed], repeat=2)
    cells_df = create_local_df(
        records.sparkSession, label_pairs, "label string, prediction string"
    ).toDF(*keys)
    counts_df = (
        model.score_usable(records).groupBy(*keys).agg(count("*").alias("row_count"))
    )
    class_size = F.sum("row_count").over(Window.partitionBy(layout.label))
    return fill_missing_groups(cells_df, counts_df, keys, ["row_count"]).withColumn(
        "label_share", safe_divide("row_count", class_size)
    )


def accuracy_by_segment(records: DataFrame, model: ChurnModel) -> DataFrame:
    """Compute accuracy and churn recall for each value of each categorical feature in a single pass."""
    scored_df = model.score_usable(records)
    segments_df = scored_df.unpivot(
        ["margin", "churned"], model.layout.text_features, "feature", "category"
    )
    is_predicted_churner = col("margin") > 0
    return segments_df.groupBy("feature", "category").agg(
        count("*").alias("row_count"),
        count_if("churned").alias("churners"),
        count_if(is_predicted_churner).alias("predicted_churners"),
        accuracy().alias("accuracy"),
        safe_divide(
            count_if(is_predicted_churner & col("churned")), count_if("churned")
        ).alias("churn_recall"),
    )


def calibration_bands(
    records: DataFrame, model: ChurnModel, num_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed retention rates in right-closed probability bins, including empty bins."""
    stayed = (~col("churned")).cast("int")
    bin_col = bin_by_edges("p_stay", [i / num_bins for i in range(1, num_bins)]).alias(
        "band_no"
    )
    metrics_df = (
        model.score_usable(records)
        .groupBy(bin_col)
        .agg(
            count("*").alias("row_count"),
            avg("p_stay").alias("mean_p_stay"),
            avg(stayed).alias("stay_rate"),
            avg((col("p_stay") - stayed) * (col("p_stay") - stayed)).alias(
                "brier_score"
            ),
        )
    )
    bins_df = create_local_df(
        records.sparkSession,
        [(bin_no,) for bin_no in range(1, num_bins + 1)],
        "band_no int",
    )
    return fill_missing_groups(bins_df, metrics_df, ["band_no"], ["row_count"])


def rank_versions(records: DataFrame, panel: ModelPanel) -> DataFrame:
    """Return each model version's accuracy, exact ROC AUC and accuracy rank; ties go to the newer version."""
    scored_df = panel.score_usable(records)
    metrics_df = roc_auc(
        scored_df,
        ["model_version"],
        row_count=lit(1),
        correct_rows=is_correct().cast("int"),
    )
    metrics_by_version = {row.model_version: row for row in metrics_df.collect()}
    empty_metrics = Row(row_count=0, correct_rows=0, roc_auc=None)
    newest_first = [
        (model, metrics_by_version.get(model.version, empty_metrics))
        for model in reversed(panel.models)
    ]
    rows = []
    for rank, (model, metrics) in enumerate(
        sorted(newest_first, key=lambda pair: -pair[1].correct_rows), 1
    ):
        model_accuracy = (
            metrics.correct_rows / metrics.row_count if metrics.row_count else None
        )
        rows.append(
            (
                model.version,
                model.run_id,
                metrics.row_count,
                metrics.correct_rows,
                model_accuracy,
                metrics.roc_auc,
                rank,
            )
        )
    schema = (
        "model_version bigint, run_id string, row_count bigint, correct_rows bigint"
    )
    return create_local_df(
        records.sparkSession,
        rows,
        f"{schema}, accuracy double, roc_auc double, accuracy_rank int",
    )


def compare_to_champion(
    records: DataFrame,
    champion: ChurnModel,
    challengers: ModelPanel,
    z_threshold: float = CRITICAL_Z_SCORE,
) -> DataFrame:
    """Classify each challenger as significantly ``better`` or ``worse`` than the champion, or otherwise ``alike``.

    Uses McNemar's test, which considers only discordant pairs (records where exactly one model is correct):
    the challenger's ``wins`` and ``losses``. The result is empty if there are no usable records.
    """
    scored_df = challengers.score_usable(
        champion.with_margin(records, "rival"), keep=["rival"]
    )
    counts_df = scored_df.groupBy("model_version").agg(
        count("*").alias("row_count"),
        count_if(is_correct() & ~is_correct("rival")).alias("wins"),
        count_if(~is_correct() & is_correct("rival")).alias("losses"),
    )
    net_wins = col("wins") - col("losses")
    z_score = safe_divide(net_wins, sqrt(col("wins") + col("losses")))
    outcome = (
        when(z_score > z_threshold, "better")
        .when(z_score < -z_threshold, "worse")
        .otherwise("alike")
    )
    return counts_df.withColumns(
        {
            "accuracy_gain": safe_divide(net_wins, "row_count"),
            "z_score": z_score,
            "outcome": outcome,
        }
    )


def split_leakage(
    train_records: DataFrame, test_records: DataFrame, model: ChurnModel
) -> DataFrame:
    """Compare test accuracy for customers seen and unseen in training, since leakage can inflate the former.

    Only usable records are included. Rows with a null identifier are treated as unseen and not counted as customers.
    """
    id_col = model.layout.identifier
    train_df = train_records.filter(model.layout.is_usable()).select(
        id_col, isnotnull(id_col).alias("trained")
    )
    test_df = model.score_usable(test_records).select(
        id_col, lit(False).alias("trained"), is_correct().alias("correct")
    )
    customers_df = (
        train_df.unionByName(test_df, allowMissingColumns=True)
        .groupBy(id_col)
        .agg(
            bool_or("trained").alias("seen_in_training"),
            count("correct").alias("test_rows"),
            count_if("correct").alias("correct_rows"),
        )
        .filter(col("test_rows") > 0)
    )
    return customers_df.groupBy("seen_in_training").agg(
        count(id_col).alias("customers"),
        F.sum("test_rows").alias("test_rows"),
        safe_divide(F.sum("correct_rows"), F.sum("test_rows")).alias("accuracy"),
    )


def best_thresholds(records: DataFrame, panel: ModelPanel) -> DataFrame:
    """Return each version's margin threshold with the best churn F1, along with the F1 at the current threshold."""
    return best_f1_thresholds(panel.score_usable(records), ["model_version"])


def daily_auc(feed: DataFrame, panel: ModelPanel) -> DataFrame:
    """Approximate ROC AUC to within 0.005 per model version and feed date. Duplicate rows are counted once."""
    group_cols = ["model_version", "feed_date"]
    scored_df = panel.score_usable(
        feed, keep=[panel.layout.key, "feed_date"], distinct=True
    )
    row_count = (col("churners") + col("stayers")).alias("row_count")
    return approximate_roc_auc(scored_df, group_cols).select(
        *group_cols, row_count, "churners", "roc_auc"
    )


def recalibration(records: DataFrame, panel: ModelPanel) -> DataFrame:
    """Refit each version's sigmoid and report the loss before and after; results are null if all margins are equal."""
    stored_sigmoids = {model.version: model.sigmoid for model in panel.models}
    fits_by_version = fit_sigmoids(
        panel.score_usable(records), "model_version", stored_sigmoids
    )
    rows = []
    for version in stored_sigmoids:
        fit = fits_by_version.get(version)
        fit_stats = (
            (fit.sigmoid.a, fit.sigmoid.b, fit.earlier_loss, fit.loss)
            if fit and fit.margins_vary
            else [None] * 4
        )
        rows.append((version, fit.rows if fit else 0, *fit_stats))
    schema = "sigmoid_a double, sigmoid_b double, loss_before double, loss_after double"
    return create_local_df(
        records.sparkSession, rows, f"model_version bigint, row_count bigint, {schema}"
    )


def prediction_flips(
    records: DataFrame, old_model: ChurnModel, new_model: ChurnModel
) -> DataFrame:
    """Return the complete records for which the two models predict different classes."""
    layout = new_model.layout
    models = {"old": old_model, "new": new_model}
    scored_df = new_model.with_margin(
        old_model.with_margin(records.filter(layout.is_complete()), "old_margin"),
        "new_margin",
    )
    margins = {prefix: col(f"{prefix}_margin") for prefix in models}
    flip_struct = struct(
        layout.key,
        layout.identifier,
        *(
            model.version_column(f"{prefix}_version")
            for prefix, model in models.items()
        ),
        *(
            predicted_label(margins[prefix], layout).alias(f"{prefix}_prediction")
            for prefix in models
        ),
        *(
            model.sigmoid.p_stay(margins[prefix]).alias(f"{prefix}_p_stay")
            for prefix, model in models.items()
        ),
    )
    # A filter would duplicate both margin expressions, making the generated code too large for the JVM to compile.
    return scored_df.select(
        inline(when((margins["old"] > 0) != (margins["new"] > 0), array(flip_struct)))
    )


def served_accuracy(
    requests: DataFrame, feed: DataFrame, panel: ModelPanel
) -> DataFrame:
    """Evaluate each version's served predictions against the customer's first label from a later day.

    Requests and labels are aggregated by day before the union to limit skew. Each customer's window partition
    then has only a few rows per day, even for a shared account that makes a third of all requests.
    """
    layout = panel.layout
    id_col = layout.identifier
    complete_df = requests.filter(layout.is_complete())
    daily_predictions_df = (
        panel.score_as_of(
            complete_df, "received_at", ["request_id", id_col, "received_at"]
        )
        .dropna(subset="model_version")
        .select(
            "request_id",
            id_col,
            "model_version",
            to_date("received_at").alias("day"),
            (col("margin") > 0).alias("flagged"),
        )
        .distinct()
        .groupBy(id_col, "day", "model_version")
        .agg(count("*").alias("requests"), count_if("flagged").alias("flagged"))
    )
    labelled_df = feed.filter(layout.is_labelled() & isnotnull(id_col)).select(
        id_col,
        col("feed_date").alias("day"),
        "loaded_at",
        layout.key,
        layout.is_churner().alias("churned"),
    )
    daily_labels_df = latest_per_key(
        labelled_df, [id_col, "day"], ["loaded_at", layout.key]
    ).select(id_col, "day", "churned")
    # Sort newest day first, with predictions before that day's label, so their frames hold only later days' labels.
    later_days_window = (
        Window.partitionBy(id_col)
        .orderBy(desc("day"), asc_nulls_first("churned"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline_df = daily_predictions_df.unionByName(
        daily_labels_df, allowMissingColumns=True
    )
    with_label_df = timeline_df.withColumn(
        "left", last("churned", ignorenulls=True).over(later_days_window)
    )
    churned = col("left")
    flagged_count = col("flagged")
    totals_df = (
        with_label_df.dropna(subset="model_version")
        .groupBy("model_version")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum(when(churned.isNotNull(), col("requests")).otherwise(0)).alias(
                "matched"
            ),
            F.sum(
                when(churned, flagged_count)
                .when(~churned, col("requests") - flagged_count)
                .otherwise(0)
            ).alias("correct"),
        )
    )
    return totals_df.withColumn("accuracy", safe_divide("correct", "matched"))
