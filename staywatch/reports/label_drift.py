"""Label and concept drift reports: changes in customer behaviour that score distributions alone cannot reveal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from staywatch.layout import SUBSCRIBER, RecordLayout
from staywatch.operators.lookup import union_all
from staywatch.operators.metrics import accuracy, is_correct, safe_divide
from staywatch.operators.scoring import ChurnModel

# For a calibrated model, this one-sided threshold raises a false alarm on about one day in 740.
ALARM_Z_SCORE = 3.0


def accuracy_shortfall(
    feed: DataFrame, model: ChurnModel, z_threshold: float = ALARM_Z_SCORE
) -> DataFrame:
    """Compare each day's observed accuracy with the accuracy expected from the model's predicted probabilities.

    A harder-to-classify population lowers both; only miscalibration creates a gap, which ``z_score``
    measures in standard deviations. Duplicate rows are counted once, and days with no usable records
    are omitted.
    """
    scored_df = (
        model.score_usable(feed)
        .select(model.layout.key, "feed_date", "churned", "margin", "p_stay")
        .distinct()
    )
    confidence = when(col("margin") > 0, 1 - col("p_stay")).otherwise(col("p_stay"))
    daily_df = scored_df.groupBy("feed_date").agg(
        count("*").alias("row_count"),
        avg(confidence).alias("expected_accuracy"),
        accuracy().alias("accuracy"),
        safe_divide(
            count_if(is_correct()) - F.sum(confidence),
            sqrt(F.sum(confidence * (1 - confidence))),
        ).alias("z_score"),
    )
    return daily_df.withColumn("degraded", zeroifnull("z_score") < -z_threshold)


def decompose_churn_shift(
    baseline: DataFrame, candidate: DataFrame, layout: RecordLayout = SUBSCRIBER
) -> DataFrame:
    """Decompose the change in churn rate into two additive effects per categorical feature (Kitagawa, 1955).

    ``mix_effect`` comes from changes in the category distribution, and ``rate_effect`` from changes in
    the churn rate within categories. A category present in only one snapshot counts towards the mix
    effect. Only labelled records are used; if either snapshot has none, both effects are null.
    """
    snapshots = {"baseline": baseline, "candidate": candidate}
    unpivoted_df = union_all(
        records.filter(layout.is_labelled())
        .select(
            lit(side).alias("side"),
            layout.is_churner().alias("churned"),
            *layout.text_features,
        )
        .unpivot(["side", "churned"], layout.text_features, "feature", "category")
        for side, records in snapshots.items()
    )
    churn_flags = {
        side: when(col("side") == side, col("churned").cast("int"))
        for side in snapshots
    }
    category_stats_df = unpivoted_df.groupBy("feature", "category").agg(
        *(count(churn_flags[side]).alias(f"{side}_rows") for side in snapshots),
        *(avg(churn_flags[side]).alias(f"{side}_rate") for side in snapshots),
    )
    old_rate = coalesce("baseline_rate", "candidate_rate")
    new_rate = coalesce("candidate_rate", "baseline_rate")

    def weighted_avg(side: str, rate: Column) -> Column:
        return safe_divide(F.sum(col(f"{side}_rows") * rate), F.sum(f"{side}_rows"))

    return category_stats_df.groupBy("feature").agg(
        weighted_avg("baseline", old_rate).alias("baseline_rate"),
        weighted_avg("candidate", new_rate).alias("candidate_rate"),
        (
            (
                weighted_avg("candidate", old_rate + new_rate)
                - weighted_avg("baseline", old_rate + new_rate)
            )
            / 2
        ).alias("mix_effect"),
        (
            (
                weighted_avg("candidate", new_rate - old_rate)
                + weighted_avg("baseline", new_rate - old_rate)
            )
            / 2
        ).alias("rate_effect"),
    )
