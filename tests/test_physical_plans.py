"""Tests for the physical plan properties that let jobs scale to much larger tables."""

import re

import pytest

from staywatch.operators.encoding import fit_encoder
from staywatch.operators.metrics import roc_auc
from staywatch.operators.split import TEST
from staywatch.operators.split_table import encode_and_split
from staywatch.plans.preparation import write_splits
from staywatch.queries import drift, evaluation, ingestion, preparation, scoring


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def find_shuffles(plan):
    return re.findall(r"(?<!Broadcast)Exchange (\w+)", plan)


def test_encoding_splitting_and_scoring_do_not_shuffle(small_tables, plan_of):
    input_df = small_tables.snapshot("current")
    encoded_df = fit_encoder(input_df).transform(input_df)
    scored_df = small_tables.latest_model().score(input_df)
    for df in (encoded_df, encode_and_split(input_df).rows, scored_df):
        assert find_shuffles(plan_of(df)) == []


def test_all_versions_are_scored_with_one_scan_and_one_join(small_tables, plan_of):
    plan = plan_of(
        small_tables.panel().score_usable(small_tables.snapshot("candidate"))
    )
    assert (plan.count("FileScan"), plan.count("Join"), find_shuffles(plan)) == (
        1,
        1,
        [],
    )
    assert "customer_id" not in plan and "In(churn, [No,Yes])" in plan


def test_reading_test_labels_prunes_partitions_and_columns(
    spark, small_tables, plan_of, tmp_path
):
    plan = plan_of(
        write_splits(spark, small_tables.path("subscribers_current"), tmp_path).labels(
            TEST
        )
    )
    assert re.search(r"PartitionFilters: \[.*split#\d+ = test", plan)
    assert "ReadSchema: struct<row_id:bigint,churn:int>" in plan


def test_exact_auc_uses_single_range_shuffle_before_aggregation(small_tables, plan_of):
    plan = plan_of(
        roc_auc(
            small_tables.latest_model().score_usable(small_tables.snapshot("current"))
        )
    )
    below_first_aggregate = plan.rsplit("HashAggregate", 1)[1]
    assert (
        find_shuffles(below_first_aggregate) == ["rangepartitioning"]
        and "Window" not in below_first_aggregate
    )


def test_exact_auc_duplicates_churners_only_after_shuffle_and_sorts_once(
    small_tables, plan_of
):
    plan = plan_of(
        roc_auc(
            small_tables.panel().score_usable(small_tables.snapshot("candidate")),
            ["model_version"],
        )
    )
    downstream_stages, scan_stage = plan.split("Exchange rangepartitioning")
    assert "_tie_order" not in scan_stage
    assert downstream_stages.rsplit("Exchange", 1)[1].count("Sort [") == 1


@pytest.mark.parametrize(("partitions", "ranges"), [(8, 16), (150, 200), (500, 1000)])
def test_exact_auc_range_partition_count_scales_with_shuffle_partitions(
    spark, plan_of, set_conf, partitions, ranges
):
    set_conf("spark.sql.shuffle.partitions", str(partitions))
    plan = plan_of(
        roc_auc(
            spark.range(100).selectExpr("double(id) AS margin", "id % 3 = 0 AS churned")
        )
    )
    assert re.search(rf"rangepartitioning\(.*, {ranges}\)", plan)


@pytest.mark.parametrize(
    "query",
    [
        ingestion.snapshot_diff,
        ingestion.infer_export_types,
        preparation.unseen_category_rates,
        scoring.top_risk_by_market,
        scoring.revenue_at_risk,
        evaluation.served_accuracy,
        evaluation.accuracy_by_segment,
        drift.score_psi_by_market,
        drift.score_psi_by_day,
        drift.approx_score_quantiles,
    ],
)
def test_rows_are_aggregated_before_shuffling_on_potentially_skewed_keys(
    spark, small_tables, plan_of, query
):
    plan = plan_of(query(spark, small_tables.folder))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    scan_stages = [
        stage
        for stage in re.split(r"(?<!Broadcast)Exchange ", plan)[1:]
        if "FileScan" in stage
    ]
    assert scan_stages and all(
        "Aggregate" in stage.split("FileScan")[0] for stage in scan_stages
    )
