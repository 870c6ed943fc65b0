"""Classifier evaluation metrics. The input has a ``margin`` column and the true label as the boolean ``churned``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    ln,
    max_by,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from staywatch.functions.literals import array_literal
from staywatch.operators.lookup import left_join_lookup
from staywatch.operators.ordering import (
    ROW_OFFSET,
    RANGE_ID,
    sum_over_preceding_ranges,
    running_totals,
    range_partition_and_sort,
)
from staywatch.operators.scoring import Sigmoid
from staywatch.sources.scratch import materialize

# Probabilities are clipped to at least this distance from 0 and 1 before taking the logarithm.
PROBABILITY_FLOOR = 2.0**-52

MAX_BAND_MARGIN = 16.0
AUC_BANDS_PER_UNIT = 128
CONFUSION_CELLS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` is 0."""
    return try_divide(numerator, denominator)


def is_correct(margin: str = "margin") -> Column:
    """Return whether the sign of the ``margin`` column matches the true label; null if the margin is null."""
    return (col(margin) > 0) == col("churned")


def accuracy(margin: str = "margin") -> Column:
    """Return an aggregate for the fraction of correct predictions; null for empty input."""
    return safe_divide(count_if(is_correct(margin)), count("*"))


def class_counts() -> list[Column]:
    """Return aggregates that count positives (``churners``) and negatives (``stayers``)."""
    return [
        count_if("churned").alias("churners"),
        count_if(~col("churned")).alias("stayers"),
    ]


def with_band(scored_df: DataFrame, bands_per_unit: int) -> DataFrame:
    """Bin each margin into a right-closed ``band``. The outer bands are open-ended, so the band count is fixed."""
    clipped_margin = greatest(
        least("margin", lit(MAX_BAND_MARGIN)), lit(-MAX_BAND_MARGIN)
    )
    return scored_df.withColumn("band", ceil(clipped_margin * bands_per_unit))


def roc_auc(
    scored_df: DataFrame, by: Sequence[str] = (), **sum_exprs: Column
) -> DataFrame:
    """Compute churners, stayers and the exact roc_auc for each group with a single range-partitioned sort.

    AUC is the fraction of positive-negative pairs in which the positive (churner) has the higher margin,
    with ties counting half. Each positive is duplicated and sorted both before and after its tied negatives,
    and both copies count the preceding negatives. Duplication happens after the shuffle, so each row is
    shuffled once. Any number of tied rows can span partitions. ``sum_exprs`` are additional
    expressions over ``margin`` and ``churned`` to sum in the same pass.
    """
    df = scored_df.select(*by, "margin", "churned").withColumn(
        "_source", spark_partition_id()
    )
    partitioned_df = df.repartitionByRange(
        _num_range_partitions(scored_df.sparkSession),
        *by,
        "margin",
        "churned",
        "_source",
    )
    tie_order = explode(F.expr("if(churned, array(-1, 1), array(0))")).alias(
        "_tie_order"
    )
    exploded_df = partitioned_df.select(*by, "margin", tie_order)
    is_original = col("_tie_order") >= 0
    range_totals_df = (
        range_partition_and_sort(
            exploded_df, [*by, "margin", "_tie_order"], is_spread=True
        )
        .withColumn("churned", col("_tie_order") != 0)
        .groupBy(RANGE_ID, *by)
        .agg(
            count_if("churned").alias("_copies"),
            count_if(~col("churned")).alias("stayers"),
            F.min(ROW_OFFSET).alias("_first_place"),
            F.sum(col(ROW_OFFSET) * col("churned").cast("double")).alias("_places"),
            *_range_boundary_aggs(),
            *(
                F.sum(when(is_original, expr)).alias(name)
                for name, expr in sum_exprs.items()
            ),
        )
        .withColumn(
            "_earlier_stayers", zeroifnull(sum_over_preceding_ranges("stayers", by))
        )
    )
    copy_count = col("_copies").cast("double")
    # A copy's offset counts all preceding rows. Subtracting other groups' rows and earlier copies leaves the negatives.
    negatives_in_range = (
        col("_places")
        - copy_count * col("_first_place")
        - copy_count * (copy_count - 1) / 2
    )
    u_statistic = (
        negatives_in_range
        + copy_count * col("_earlier_stayers")
        - _ties_with_earlier_ranges(by)
    ) / 2
    totals_df = (
        range_totals_df.withColumn("_wins", u_statistic)
        .groupBy(*by)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ["_wins", "_copies", "stayers", *sum_exprs]
            )
        )
        .withColumn("churners", F.expr("_copies DIV 2"))
    )
    return totals_df.select(
        *by,
        "churners",
        "stayers",
        *sum_exprs,
        safe_divide("_wins", _pair_count()).alias("roc_auc"),
    )


def _num_range_partitions(spark: SparkSession) -> int:
    """Return twice the shuffle partition count, since duplicating positives can double a partition's size.

    Above the bypass merge threshold Spark buffers a task's shuffle output in memory, so the doubling never crosses it.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    threshold = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return (
        2 * shuffle_partitions
        if shuffle_partitions > threshold
        else min(2 * shuffle_partitions, threshold)
    )


def _range_boundary_aggs() -> list[Column]:
    """Aggregate a sorted range's lowest margin and positive count there, and its top negatives' margin and count."""
    offset = col(ROW_OFFSET)
    is_negative = ~col("churned")
    first_top_negative = F.max(
        when(is_negative, struct("margin", (-offset).alias("minus_place")))
    )
    return [
        # Only a range's first row can continue a tie. collect_list forces an ObjectHashAggregate,
        # which supports the struct above; Spark would otherwise sort all rows a second time.
        get(collect_list(when(offset == 0, col("margin"))), 0).alias("_lowest_margin"),
        # The first copies of the positives at the lowest margin sort before all other rows.
        (F.min(when(col("_tie_order") >= 0, offset)) - F.min(offset)).alias(
            "_lowest_churners"
        ),
        first_top_negative["margin"].alias("_top_margin"),
        (
            F.max(when(is_negative, offset)) + first_top_negative["minus_place"] + 1
        ).alias("_top_stayers"),
    ]


def _ties_with_earlier_ranges(by: Sequence[str]) -> Column:
    """Count tied pairs between a range's positives and the negatives of preceding ranges, from per-range totals.

    When a tie spans ranges, its negatives sort first. Such pairs can therefore only consist of the
    range's lowest-margin positives and the highest-margin negatives of the preceding ranges.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below_top = col("_earlier_stayers") + col("stayers") - col("_top_stayers")
    top_negatives = col("_earlier_stayers") - max_by(
        negatives_below_top, struct("_top_margin", -negatives_below_top)
    ).over(preceding_window)
    is_tied = (
        F.max("_top_margin").over(preceding_window).eqNullSafe(col("_lowest_margin"))
    )
    return zeroifnull(
        when(is_tied, col("_lowest_churners").cast("double") * top_negatives)
    )


def _pair_count() -> Column:
    return col("churners").cast("double") * col("stayers")


def approximate_roc_auc(
    scored_df: DataFrame, by: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Compute churners, stayers and an approximate roc_auc for each group, guaranteed to be within ``max_error``.

    Margins are binned into narrow bands to avoid sorting the rows. Only pairs within a band containing
    multiple distinct margins can be miscounted, each by 0.5. Groups whose error bound reaches
    ``max_error`` fall back to the exact computation.
    """
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    estimates_df = materialize(
        with_band(scored_df, AUC_BANDS_PER_UNIT)
        .groupBy(*by, "band")
        .agg(*class_counts(), (F.min("margin") < F.max("margin")).alias("is_mixed"))
        .withColumn(
            "wins",
            col("churners")
            * (F.sum("stayers").over(cumulative_window) - col("stayers") / 2),
        )
        .withColumn("doubts", when(col("is_mixed"), _pair_count() / 2).otherwise(0))
        .groupBy(*by)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("churners", "stayers", "wins", "doubts")
            )
        )
        .withColumn(
            "is_close", zeroifnull(safe_divide("doubts", _pair_count())) < max_error
        )
    )
    within_tolerance_df = estimates_df.filter("is_close").select(
        *by, "churners", "stayers", safe_divide("wins", _pair_count()).alias("roc_auc")
    )
    fallback_groups_df = estimates_df.filter(~col("is_close")).select(*by, "is_close")
    if fallback_groups_df.isEmpty():
        return within_tolerance_df
    return within_tolerance_df.unionByName(
        roc_auc(
            left_join_lookup(scored_df, fallback_groups_df, by).filter(
                ~col("is_close")
            ),
            by,
        )
    )


def classification_metrics(scored_df: DataFrame, sigmoid: Sigmoid) -> DataFrame:
    """Return one row with row_count, accuracy, support-weighted precision, recall and F1, log_loss and roc_auc."""
    churned = col("churned")
    p_stay = sigmoid.p_stay(col("margin"))
    totals_df = roc_auc(
        scored_df,
        caught=(churned & is_correct()).cast("int"),
        cleared=(~churned & is_correct()).cast("int"),
        surprise=_negative_log_likelihood(when(churned, 1 - p_stay).otherwise(p_stay)),
    )
    return _metrics_from_totals(totals_df)


def metrics_from_curve(points_df: DataFrame, sigmoid: Sigmoid) -> DataFrame:
    """Compute :func:`classification_metrics` from :func:`curve_points_with_counts` output, avoiding another sort."""
    p_stay = sigmoid.p_stay(col("threshold"))
    log_loss = col("churners") * _negative_log_likelihood(1 - p_stay) + col(
        "stayers"
    ) * _negative_log_likelihood(p_stay)
    confusion_matrix = confusion_cells()
    totals_df = points_df.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("churners", "stayers")),
        confusion_matrix["true_positives"].alias("caught"),
        confusion_matrix["true_negatives"].alias("cleared"),
        F.sum(log_loss).alias("surprise"),
        *curve_areas(),
    )
    return _metrics_from_totals(totals_df)


def _metrics_from_totals(totals_df: DataFrame) -> DataFrame:
    positives, negatives, tp, tn = map(
        col, ("churners", "stayers", "caught", "cleared")
    )
    row_count = positives + negatives
    predicted_positives = tp + negatives - tn

    def weighted_average(positive_metric: Column, negative_metric: Column) -> Column:
        return safe_divide(
            positives * zeroifnull(positive_metric)
            + negatives * zeroifnull(negative_metric),
            row_count,
        )

    f1 = weighted_average(
        safe_divide(2 * tp, predicted_positives + positives),
        safe_divide(2 * tn, row_count - predicted_positives + negatives),
    )
    return totals_df.select(
        row_count.alias("row_count"),
        safe_divide(tp + tn, row_count).alias("accuracy"),
        weighted_average(
            safe_divide(tp, predicted_positives),
            safe_divide(tn, row_count - predicted_positives),
        ).alias("weighted_precision"),
        weighted_average(safe_divide(tp, positives), safe_divide(tn, negatives)).alias(
            "weighted_recall"
        ),
        f1.alias("weighted_f1"),
        safe_divide("surprise", row_count).alias("log_loss"),
        "roc_auc",
    )


def _negative_log_likelihood(probability: Column) -> Column:
    return -ln(
        least(greatest(probability, lit(PROBABILITY_FLOOR)), lit(1 - PROBABILITY_FLOOR))
    )


def curve_points(scored_df: DataFrame) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct margin in descending order."""
    return curve_points_with_counts(scored_df.withColumn("_all", lit(0)), "_all").drop(
        "_all", "churners", "stayers"
    )


def curve_points_with_counts(scored_df: DataFrame, model_col: str) -> DataFrame:
    """Compute :func:`curve_points` with class counts for each integer model id in ``model_col``. Assumes few models."""
    counts_df = scored_df.groupBy(model_col, "margin").agg(
        *class_counts(), lit(1).alias("points")
    )
    points_df = running_totals(
        counts_df, [model_col], [desc("margin")], ["points", "churners", "stayers"]
    )
    totals = (
        points_df.groupBy(model_col).agg(F.sum("churners"), F.sum("stayers")).collect()
    )
    model_ids, positives, negatives = (
        array_literal((row[i] for row in totals), "bigint") for i in range(3)
    )
    model_index = (array_position(model_ids, col(model_col)) - 1).cast("int")
    tp = col("running_churners")
    fp = col("running_stayers")
    return points_df.select(
        model_col,
        col("running_points").alias("point_no"),
        col("margin").alias("threshold"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        safe_divide(tp, get(positives, model_index)).alias("true_positive_rate"),
        safe_divide(fp, get(negatives, model_index)).alias("false_positive_rate"),
        safe_divide(tp, tp + fp).alias("yes_precision"),
        "churners",
        "stayers",
    )


def confusion_cells() -> dict[str, Column]:
    """Return confusion matrix aggregates over :func:`curve_points_with_counts`, with churn as the positive class."""
    predicts_churn = col("threshold") > 0
    cells = (
        when(condition, col(count_col))
        for condition in (predicts_churn, ~predicts_churn)
        for count_col in ("churners", "stayers")
    )
    return {
        name: zeroifnull(F.sum(cell)).alias(name)
        for name, cell in zip(CONFUSION_CELLS, cells)
    }


def curve_areas() -> list[Column]:
    """Return the ``roc_auc`` and ``average_precision`` aggregates over :func:`curve_points_with_counts`."""
    positives = col("churners").cast("double")
    negatives = col("stayers").cast("double")
    concordant_pairs = negatives * (col("true_positives") - positives / 2)
    return [
        safe_divide(F.sum(concordant_pairs), F.sum(positives) * F.sum(negatives)).alias(
            "roc_auc"
        ),
        safe_divide(F.sum(positives * col("yes_precision")), F.sum(positives)).alias(
            "average_precision"
        ),
    ]
