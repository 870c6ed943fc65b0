"""End-to-end tests for the batch jobs, including recovery from interrupted runs."""

import random
from datetime import timedelta

import pytest
from staywatch.plans.batch_scoring import write_scores
from staywatch.plans.feed_merge import CustomerTable, merge_feed
from staywatch.plans.rollback import roll_back
from staywatch.plans.validation import validate
from staywatch.reports.model_quality import confusion_matrix
from staywatch.sources.merged_table import MergedTable
from staywatch.sources.tables import feed_schema, requests_schema
from tests import brute_force
from tests.builders import (
    START,
    feed_row,
    make_learnable_records,
    model,
    record,
    table,
    write_parquet,
)
from tests.comparison import assert_same_rows
from tests.conftest import Stopped

CURRENT = make_learnable_records(1500)
SHORT_TENURE_RECORDS = make_learnable_records(1000, seed=1, longest_tenure=30)


def get_store_state(store):
    return store.versions(), store.current().name, store.baseline().name


def register_dataset(store, rows):
    return store.add_dataset(table(store.spark, rows).coalesce(2))


def make_daily_feed(day, size, max_tenure, first_id=0, **overrides):
    rows = make_learnable_records(size, day + 5, day * 10_000 + first_id, max_tenure)
    return [feed_row(day=day, **row | overrides) for row in rows]


def assert_psi_matches_brute_force(store, history, feeds):
    """Verify the row counts and PSI of each drift check. ``feeds`` holds the feed rows as of each check."""
    baseline = CURRENT
    for check, feed in zip(history, feeds, strict=True):
        day_rows = list(
            {
                row["row_id"]: row
                for row in feed
                if row["feed_date"] == check.feed_date
            }.values()
        )
        scorer = store.load(check.checked_version).score_complete
        scores = [
            [row.p_stay for row in scorer(table(store.spark, rows)).collect()]
            for rows in (baseline, day_rows)
        ]
        assert (check.delivered_rows, check.baseline_rows, check.candidate_rows) == (
            len(day_rows),
            *map(len, scores),
        )
        assert check.psi == (
            pytest.approx(brute_force.psi(*scores)) if scores[1] else None
        )
        baseline = day_rows if check.action == "retrained" else baseline


SNAPSHOT = [
    record(row_id, customer_id=customer)
    for row_id, customer in {900: "a", 1: "b", 2: "b", 3: None}.items()
]
FEED = [
    feed_row(1, day=20, customer_id="a"),
    feed_row(2, day=20, customer_id="a", market=None),
    feed_row(9, day=0, customer_id="a", loaded_at=START + timedelta(40)),
    feed_row(4, day=0, customer_id="A"),
    *[feed_row(5, day=1, customer_id=None)] * 2,
]


def assert_merged(customers):
    expected = [("a", 2, None), ("b", 2, "North"), ("A", 4, "North")]
    assert_same_rows(
        customers.read().select("customer_id", "source_row_id", "market"), expected
    )
    assert sorted(row.row_id for row in customers.quarantined().collect()) == [3, 5]


def test_upsert_is_order_independent_and_idempotent(spark, tmp_path):
    customers = CustomerTable(spark, tmp_path)
    shuffled = random.Random(2).sample(FEED, len(FEED))
    customers.start_from(table(spark, SNAPSHOT))
    for batch in (shuffled[:3], shuffled[3:], shuffled[:3]):
        customers.upsert(table(spark, batch, feed_schema()))
    assert_merged(customers)
    assert dict(customers.as_snapshot().select("row_id", "customer_id").collect()) == {
        1: "A",
        2: "a",
        3: "b",
    }


def test_interrupted_merge_completes_on_rerun(spark, tmp_path, stop_before):
    inputs = table(spark, SNAPSHOT), table(spark, FEED, feed_schema()), tmp_path
    stop_before(
        MergedTable, "merge", lambda target, df: not df.filter("row_id = 9").isEmpty()
    )
    with pytest.raises(Stopped):
        merge_feed(*inputs)
    assert_merged(merge_feed(*inputs))


def test_merge_picks_up_changed_snapshot_and_new_batch_with_same_dates_and_size(
    spark, tmp_path
):
    def run_merge(snapshot_ids, feed_id):
        snapshot_df = table(
            spark,
            [
                record(ord(customer_id), customer_id=customer_id)
                for customer_id in snapshot_ids
            ],
        )
        feed_df = table(
            spark, [feed_row(ord(feed_id), customer_id=feed_id)], feed_schema()
        )
        return sorted(merge_feed(snapshot_df, feed_df, tmp_path).read().collect())

    run_merge("a", "x")
    merged = run_merge("ab", "y")
    assert [row.customer_id for row in merged] == ["a", "b", "x", "y"]
    assert run_merge("ab", "y") == merged


def test_write_scores_uses_selected_model_and_overwrites_output(spark, store, tmp_path):
    store.import_models([model(spark, 1), model(spark, 2, intercept=0.0)])
    source = write_parquet(tmp_path / "in.parquet", [record(1)])
    for selector, expected in [
        ({}, (2, "No")),
        ({"version": 1}, (1, "Yes")),
        ({"run_id": "run-1"}, (1, "Yes")),
    ]:
        scores_df = write_scores(
            spark, source, store.path, tmp_path / "scores", **selector
        )
        assert scores_df.select("model_version", "prediction").collect() == [expected]


def test_validation_reports_every_failed_rule_per_row(spark, tmp_path):
    rows = [
        record(1),
        record(2, tenure=None, churn="no"),
        record(3, customer_id=None, total_charges="1e3"),
    ]
    validate(
        {"new": table(spark, [*rows, record(4, customer_id="c1")])},
        tmp_path / "failures",
    )
    expected = {
        1: ["repeated_customer_id"],
        2: ["repeated_customer_id", "incomplete", "unlabelled"],
    }
    expected[3] = ["no_customer_id", "missing_total"]
    failures_df = spark.read.parquet(str(tmp_path / "failures"))
    assert_same_rows(
        failures_df,
        [("new", row_id, rule) for row_id, rules in expected.items() for rule in rules],
    )
