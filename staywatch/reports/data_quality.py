"""Data quality reports: column profiles, snapshot diffs, and categories unseen by a model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from staywatch.functions.numbers import cast_to_double
from staywatch.layout import SUBSCRIBER, RecordLayout
from staywatch.operators.categories import UNSEEN_CODE, CategoryDictionary
from staywatch.operators.encoding import Encoder
from staywatch.operators.lookup import union_all
from staywatch.operators.selection import latest_per_customer
from staywatch.session import run_concurrently

# 2^15 registers give a standard error of about 0.6%.
SKETCH_BITS = 15


def numeric_profile(
    snapshots: Mapping[str, DataFrame], layout: RecordLayout = SUBSCRIBER
) -> DataFrame:
    """Compute the null count, mean, min and max of each numeric feature, in one pass per snapshot."""
    features = layout.numeric_features

    def profile_snapshot(name: str, snapshot: DataFrame) -> DataFrame:
        stats_df = snapshot.select(
            *(cast_to_double(snapshot, feature).alias(feature) for feature in features)
        ).agg(
            *(
                struct(
                    count("*").alias("row_count"),
                    count_if(isnull(feature)).alias("missing_rows"),
                    avg(feature).alias("mean_value"),
                    F.min(feature).alias("min_value"),
                    F.max(feature).alias("max_value"),
                ).alias(feature)
                for feature in features
            )
        )
        unpivoted_df = stats_df.unpivot([], features, "feature", "summary")
        return unpivoted_df.select(lit(name).alias("snapshot"), "feature", "summary.*")

    return union_all(
        profile_snapshot(name, snapshot) for name, snapshot in snapshots.items()
    )


def distinct_value_estimates(
    tables: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compute each column's non-null count and HyperLogLog cardinality estimate without shuffling input rows."""

    def estimate_cardinality(name: str, df: DataFrame) -> DataFrame:
        # Hash the values first because the HLL sketch ignores empty strings.
        hashed_df = df.select(
            *(
                when(isnotnull(column), xxhash64(column)).alias(column)
                for column in columns
            )
        )
        stats_df = hashed_df.agg(
            *(
                struct(
                    count(column).alias("filled_rows"),
                    hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS)).alias(
                        "distinct_values"
                    ),
                ).alias(column)
                for column in columns
            )
        )
        unpivoted_df = stats_df.unpivot([], list(columns), "column_name", "summary")
        return unpivoted_df.select(
            lit(name).alias("table_name"), "column_name", "summary.*"
        )

    return union_all(estimate_cardinality(name, df) for name, df in tables.items())


def snapshot_changes(
    current: DataFrame, candidate: DataFrame, layout: RecordLayout = SUBSCRIBER
) -> DataFrame:
    """Report whether promoting the candidate would add, remove or change each customer, and which columns differ."""
    compare_cols = [name for name in layout.columns if name != layout.identifier]

    def cast_and_deduplicate(snapshot: DataFrame) -> DataFrame:
        casts = {
            name: cast_to_double(snapshot, name) for name in layout.numeric_features
        }
        return latest_per_customer(snapshot.withColumns(casts), layout)

    joined_df = (
        cast_and_deduplicate(current)
        .alias("old")
        .join(cast_and_deduplicate(candidate).alias("new"), layout.identifier, "full")
    )
    diff_exprs = (
        when(~col(f"old.{name}").eqNullSafe(col(f"new.{name}")), name)
        for name in compare_cols
    )
    diff_df = joined_df.select(
        layout.identifier,
        concat_ws(",", *diff_exprs).alias("changed_columns"),
        col(f"old.{layout.key}").alias("current_row_id"),
        col(f"new.{layout.key}").alias("candidate_row_id"),
    )
    status = (
        when(isnull("current_row_id"), "added")
        .when(isnull("candidate_row_id"), "removed")
        .when(col("changed_columns") == "", "same")
        .otherwise("changed")
    )
    changed_cols = when(status == "changed", col("changed_columns")).alias(
        "changed_columns"
    )
    return diff_df.select(
        layout.identifier,
        status.alias("status"),
        changed_cols,
        "current_row_id",
        "candidate_row_id",
    )


def code_shifts(
    current: DataFrame, candidate: DataFrame, layout: RecordLayout = SUBSCRIBER
) -> DataFrame:
    """Return the categories whose codes differ when each snapshot is encoded independently."""
    columns = [*layout.text_features, layout.label]
    current_codes_df, candidate_codes_df = run_concurrently(
        current.sparkSession,
        lambda: CategoryDictionary(current, columns).table(),
        lambda: CategoryDictionary(candidate, columns).table(),
    )
    combined_df = current_codes_df.select(
        "column_name", "category", col("code").alias("current_code")
    ).unionByName(
        candidate_codes_df.withColumnRenamed("code", "candidate_code"),
        allowMissingColumns=True,
    )
    codes_df = combined_df.groupBy("column_name", "category").agg(
        *(
            F.max(name).alias(name)
            for name in ("current_code", "candidate_code", "row_count")
        )
    )
    status = (
        when(isnull("current_code"), "new")
        .when(isnull("candidate_code"), "gone")
        .otherwise("shifted")
    )
    return codes_df.filter(~equal_null("current_code", "candidate_code")).select(
        "column_name",
        "category",
        "current_code",
        "candidate_code",
        status.alias("status"),
        zeroifnull("row_count").alias("candidate_rows"),
    )


def unseen_categories_by_day(requests: DataFrame, encoder: Encoder) -> DataFrame:
    """Count requests with categories unknown to the encoder per day and feature, and report the most frequent one."""
    features = encoder.layout.text_features
    joined_df, code_exprs = encoder.expressions(requests)
    flagged_df = joined_df.withColumns(
        {f"_unseen_{name}": code_exprs[name] == UNSEEN_CODE for name in features}
    )
    # Null out known values so that nearly all of a day's requests aggregate into one row before the unpivot.
    masked_df = flagged_df.select(
        "request_id",
        to_date("received_at").alias("request_date"),
        *(f"_unseen_{name}" for name in features),
        *(when(col(f"_unseen_{name}"), col(name)).alias(name) for name in features),
    )
    feature_structs = [
        struct(
            lit(name).alias("feature"),
            col(f"_unseen_{name}").alias("unseen"),
            col(name).alias("value"),
        )
        for name in features
    ]
    value_counts_df = (
        masked_df.distinct()
        .groupBy(*masked_df.columns[1:])
        .agg(count("*").alias("requests"))
        .select("request_date", "requests", inline(array(*feature_structs)))
        .groupBy("request_date", "feature", "unseen", "value")
        .agg(F.sum("requests").alias("requests"))
    )
    unseen_requests = F.sum(when(col("unseen"), col("requests")).otherwise(0))
    most_frequent = F.min(when(isnotnull("value"), struct(-col("requests"), "value")))
    return value_counts_df.groupBy("request_date", "feature").agg(
        F.sum("requests").alias("requests"),
        unseen_requests.alias("unseen_requests"),
        (unseen_requests / F.sum("requests")).alias("unseen_share"),
        count_if("unseen").alias("unseen_values"),
        most_frequent["value"].alias("top_unseen"),
    )
