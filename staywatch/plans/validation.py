"""Data quality checks for snapshot rows that would break or bias a model."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from staywatch.functions.numbers import truncate_to_int
from staywatch.layout import SUBSCRIBER, RecordLayout
from staywatch.operators.lookup import left_join_lookup, fill_missing_groups, union_all
from staywatch.operators.metrics import safe_divide
from staywatch.session import run_concurrently
from staywatch.sources.local import create_local_df
from staywatch.sources.outputs import overwrite_table

RULES = (
    "no_customer_id",
    "repeated_customer_id",
    "incomplete",
    "unlabelled",
    "missing_total",
)


def rule_failures(snapshot: DataFrame, layout: RecordLayout = SUBSCRIBER) -> DataFrame:
    """Return one row per record and failed rule, containing the record key and ``rule_name``."""
    customer_id = col(layout.identifier)
    id_counts_df = (
        snapshot.filter(customer_id.isNotNull())
        .groupBy(customer_id)
        .agg(count("*").alias("_copies"))
    )
    failure_conditions = {
        "no_customer_id": customer_id.isNull(),
        "repeated_customer_id": col("_copies").isNotNull(),
        "incomplete": ~layout.is_complete(),
        "unlabelled": ~layout.is_labelled(),
        "missing_total": truncate_to_int(snapshot, layout.total).isNull(),
    }
    flags_df = left_join_lookup(
        snapshot, id_counts_df.filter(col("_copies") > 1), [layout.identifier]
    ).select(layout.key, *(failure_conditions[rule].alias(rule) for rule in RULES))
    return (
        flags_df.unpivot(layout.key, list(RULES), "rule_name", "failed")
        .filter("failed")
        .drop("failed")
    )


def validate(
    snapshots: Mapping[str, DataFrame],
    failures_path: str,
    layout: RecordLayout = SUBSCRIBER,
) -> DataFrame:
    """Validate each snapshot's schema, write rule failures to ``failures_path``, and return counts by snapshot and rule."""
    for name, snapshot in snapshots.items():
        layout.check(snapshot, f"snapshot {name}")
    spark = next(iter(snapshots.values())).sparkSession
    results = run_concurrently(
        spark,
        *(
            partial(_validate_snapshot, name, snapshot, layout)
            for name, snapshot in snapshots.items()
        ),
    )
    failures_df = overwrite_table(union_all(df for df, _ in results), failures_path)
    all_groups = [
        (name, rule, row_count)
        for name, (_, row_count) in zip(snapshots, results)
        for rule in RULES
    ]
    group_keys = ["snapshot", "rule_name"]
    return fill_missing_groups(
        create_local_df(
            spark, all_groups, "snapshot string, rule_name string, row_count bigint"
        ),
        failures_df.groupBy(*group_keys).agg(count("*").alias("failed_rows")),
        group_keys,
        counts=["failed_rows"],
    ).withColumn("failed_share", safe_divide("failed_rows", "row_count"))


def _validate_snapshot(
    name: str, snapshot: DataFrame, layout: RecordLayout
) -> tuple[DataFrame, int]:
    return (
        rule_failures(snapshot, layout).select(lit(name).alias("snapshot"), "*"),
        snapshot.count(),
    )
