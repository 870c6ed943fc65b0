"""Retention reports: risk rankings, call lists, churn reasons, revenue at risk and survival curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_if,
    desc,
    exp,
    get,
    grouping_id,
    isnotnull,
    lit,
    ln,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from staywatch.functions.literals import array_literal
from staywatch.layout import SUBSCRIBER, RecordLayout
from staywatch.operators.ordering import running_totals, with_global_row_number
from staywatch.operators.scoring import ChurnModel
from staywatch.operators.selection import latest_per_customer, top_per_group
from staywatch.sources.scratch import materialize


def risk_ranking(snapshot: DataFrame, model: ChurnModel) -> DataFrame:
    """Rank complete records by ascending ``p_stay``, starting at 1 and breaking ties by row key."""
    layout = model.layout
    scored_df = materialize(
        model.score_complete(snapshot).select(layout.key, layout.identifier, "p_stay")
    )
    return with_global_row_number(scored_df, ["p_stay", layout.key], "risk_rank")


def score_active_customers(
    snapshot: DataFrame, model: ChurnModel, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, margin and p_stay for customers whose latest record is complete and not marked churned."""
    layout = model.layout
    # Score before deduplicating so that only the required columns are shuffled.
    margin = when(~layout.is_churner(), col("margin")).alias("margin")
    scored_df = model.with_margin(snapshot).select(
        layout.key, layout.identifier, *keep_cols, margin
    )
    active_df = latest_per_customer(scored_df, layout).filter(isnotnull("margin"))
    return active_df.withColumn("p_stay", model.sigmoid.p_stay(col("margin")))


def call_lists(
    snapshot: DataFrame,
    model: ChurnModel,
    segment_col: str = "market",
    top_n: int = 100,
) -> DataFrame:
    """Return the ``top_n`` active customers with the highest churn risk in each segment."""
    id_col = model.layout.identifier
    active_df = score_active_customers(snapshot, model, [segment_col])
    ranked_df = top_per_group(
        active_df,
        [segment_col],
        [desc("margin"), col(id_col)],
        top_n,
        id_col,
        "risk_rank",
    )
    return ranked_df.select(segment_col, "risk_rank", id_col, "margin", "p_stay")


def revenue_at_risk(
    snapshot: DataFrame,
    model: ChurnModel,
    rollup_cols: Sequence[str] = ("market", "contract"),
    revenue_col: str = "monthly_charges",
) -> DataFrame:
    """Roll up expected churners and revenue loss; ``grain`` is each row's finest grouping column, or 'total'."""
    p_churn = 1 - col("p_stay")
    totals_df = (
        score_active_customers(snapshot, model, [*rollup_cols, revenue_col])
        .rollup(*rollup_cols)
        .agg(
            bit_count(grouping_id()).alias("levels_summed"),
            F.count("*").alias("customers"),
            F.sum(p_churn).alias("expected_churners"),
            F.sum(revenue_col).alias("monthly_revenue"),
            F.sum(col(revenue_col) * p_churn).alias("expected_loss"),
        )
    )
    grain = get(
        array_literal([*reversed(rollup_cols), "total"], "string"), "levels_summed"
    )
    return totals_df.select(grain.alias("grain"), "*").drop("levels_summed")


def churn_reasons(snapshot: DataFrame, model: ChurnModel, count: int = 3) -> DataFrame:
    """Return each predicted churner's top ``count`` features by margin contribution relative to the average record."""
    layout = model.layout
    means = model.encoder.means(snapshot)
    encoded_df = model.encoder.transform(snapshot.filter(layout.is_complete()))
    contributions = [
        struct(
            (weight * (col(name) - lit(means[name]))).alias("contribution"),
            lit(-index).alias("precedence"),
        )
        for index, (name, weight) in enumerate(model.linear.weights.items())
    ]
    top_reasons = when(
        model.linear.margin() > 0,
        F.slice(sort_array(array(*contributions), asc=False), 1, count),
    )
    return encoded_df.select(
        layout.key, posexplode(top_reasons).alias("index", "reason")
    ).select(
        layout.key,
        (col("index") + 1).alias("reason_no"),
        get(array_literal(layout.features, "string"), -col("reason.precedence")).alias(
            "feature"
        ),
        "reason.contribution",
    )


def survival_curves(
    snapshot: DataFrame,
    segment_col: str = "contract",
    duration_col: str = "tenure",
    layout: RecordLayout = SUBSCRIBER,
) -> DataFrame:
    """Compute the at-risk count, churn count and survival probability for each segment and duration.

    ``survival`` is the Kaplan-Meier estimate, with customers who have not churned treated as right-censored.
    Each customer's latest record is used, provided it is labelled and has a non-negative duration.
    """
    valid_duration = when(
        layout.is_labelled() & (col(duration_col) >= 0), col(duration_col)
    ).alias(duration_col)
    records_df = snapshot.select(
        layout.key,
        layout.identifier,
        segment_col,
        valid_duration,
        layout.is_churner().alias("churned"),
    )
    customers_df = latest_per_customer(records_df, layout).filter(
        isnotnull(duration_col)
    )
    counts_df = customers_df.groupBy(segment_col, duration_col).agg(
        F.count("*").alias("customers"), count_if("churned").alias("leavers")
    )
    at_risk_df = running_totals(
        counts_df, [segment_col], [desc(duration_col)], ["customers"]
    ).withColumnRenamed("running_customers", "at_risk")
    # Compute the cumulative product as a sum of logs. A factor can be zero only at a segment's longest duration.
    conditional_survival = 1 - col("leavers") / col("at_risk")
    curves_df = running_totals(
        at_risk_df.withColumn("log", zeroifnull(ln(conditional_survival))),
        [segment_col],
        [duration_col],
        ["log"],
    )
    survival = when(conditional_survival > 0, exp("running_log")).otherwise(0.0)
    return curves_df.select(
        segment_col, duration_col, "at_risk", "leavers", survival.alias("survival")
    )
