import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import count, desc, lit, spark_partition_id

from staywatch.operators import lookup
from staywatch.operators.ordering import (
    RANGE_ID,
    running_totals,
    range_partition_and_sort,
    with_global_row_number,
)
from staywatch.operators.selection import latest_per_key, top_per_group
from staywatch.sources.local import create_local_df
from tests.builders import column
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("budget", [lookup.BROADCAST_BYTES, 5000, 1000, 1])
def test_left_join_lookup_is_null_safe_at_any_broadcast_threshold(
    spark, monkeypatch, budget
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", budget)
    keys = (
        ["hot"] * 100
        + [None] * 50
        + ["hot but absent"] * 100
        + [f"k{i}" for i in range(60)]
    )
    entries = {"hot": 1, None: 2, "": 3, **{f"k{i}": i for i in range(0, 400, 2)}}
    joined_df = lookup.left_join_lookup(
        column(spark, keys, "string"),
        create_local_df(spark, entries.items(), "x string, y int"),
        ["x"],
    )
    assert_same_rows(
        joined_df, [(row_id, key, entries.get(key)) for row_id, key in enumerate(keys)]
    )


def test_left_join_lookup_avoids_skew_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1000)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(0, 6000, 1, 8).selectExpr("if(id % 3 = 0, 0, id) AS key")
    joined_df = lookup.left_join_lookup(
        skewed_df, spark.range(6000).selectExpr("id AS key", "id AS found"), ["key"]
    )
    partition_sizes = [
        size
        for _, size in joined_df.groupBy(spark_partition_id())
        .agg(count("found"))
        .collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 750


def test_global_row_number_follows_sort_order_across_partitions(spark):
    values = random.Random(1).choices([0.5] * 10 + list(range(20)), k=900)
    numbered_df = with_global_row_number(
        column(spark, map(float, values), "double"), [desc("x"), "row_id"], "place"
    )
    expected_order = sorted(range(900), key=lambda row_id: (-values[row_id], row_id))
    assert dict(numbered_df.select("place", "row_id").collect()) == dict(
        enumerate(expected_order, 1)
    )


def test_tied_rows_are_distributed_across_range_partitions(spark):
    partitioned_df = range_partition_and_sort(
        spark.range(4000).withColumn("x", lit(1.0)), ["x", "id"]
    )
    assert (
        max(size for _, size in partitioned_df.groupBy(RANGE_ID).count().collect())
        < 1000
    )


def test_running_totals_restart_with_each_group(spark):
    group_sizes = {None: 40, "large": 500, "one": 1, "small": 7}
    rows = [
        (group, i, i % 5) for group, size in group_sizes.items() for i in range(size)
    ]
    totals_df = running_totals(
        create_local_df(spark, rows, "g string, place int, n int"),
        ["g"],
        ["place"],
        ["n"],
    )
    expected = [
        total
        for size in group_sizes.values()
        for total in accumulate(i % 5 for i in range(size))
    ]
    assert_same_rows(totals_df, [(*row, total) for row, total in zip(rows, expected)])


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [
        ("a", None, 9, "undated"),
        ("a", 1, 1, "old"),
        *[("a", 1, 2, None)] * 2,
        (None, None, 1, "only"),
    ]
    latest_df = latest_per_key(
        create_local_df(spark, rows, "k string, day int, n int, v string"),
        ["k"],
        ["day", "n"],
    )
    assert_same_rows(latest_df, [("a", 1, 2, None), (None, None, 1, "only")])


def test_top_per_group_handles_large_and_small_groups(spark):
    df = spark.range(1002).selectExpr("id", "if(id < 2, NULL, 'large') AS g")
    top_df = top_per_group(df, ["g"], [desc("id")], 3, "id")
    assert_same_rows(
        top_df,
        [
            (1, None, 1),
            (0, None, 2),
            (1001, "large", 1),
            (1000, "large", 2),
            (999, "large", 3),
        ],
    )
