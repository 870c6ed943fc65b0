import math

import pytest

from staywatch.operators.panel import ModelPanel
from staywatch.reports.label_drift import accuracy_shortfall, decompose_churn_shift
from staywatch.reports.model_quality import compare_to_champion, split_leakage
from staywatch.sources.tables import feed_schema
from tests.builders import feed_row, model, record, registry_row, table
from tests.comparison import assert_same_rows


def make_constant_model(spark, p_stay: float, version: int = 1):
    weights = {name: 0.0 for name in registry_row(version) if name.startswith("w_")}
    return model(
        spark,
        version,
        **weights,
        intercept=math.log(1 / p_stay - 1),
        sigmoid_a=1.0,
        sigmoid_b=0.0
    )


def labels(churner_count: int, row_count: int) -> list[str]:
    return ["Yes"] * churner_count + ["No"] * (row_count - churner_count)


def make_contract_churn_df(spark, **counts: tuple[int, int]):
    pairs = [
        (contract, label)
        for contract, sizes in counts.items()
        for label in labels(*sizes)
    ]
    return table(
        spark,
        [
            record(i, contract=contract, churn=label)
            for i, (contract, label) in enumerate(pairs)
        ],
    )


def test_only_days_below_expected_accuracy_are_degraded(spark):
    day_labels = [
        (day, label)
        for day, churners in enumerate([20, 40, 0])
        for label in [*labels(churners, 100), None]
    ]
    rows = [feed_row(i, day, churn=label) for i, (day, label) in enumerate(day_labels)]
    report = accuracy_shortfall(
        table(spark, rows + rows[:30], feed_schema()), make_constant_model(spark, 0.8)
    )
    expected = [
        (100, 0.8, 0.8, 0.0, False),
        (100, 0.8, 0.6, -5.0, True),
        (100, 0.8, 1.0, 5.0, False),
    ]
    assert_same_rows(report.drop("feed_date"), expected)


@pytest.mark.parametrize(
    ("counts", "effects"),
    [
        (dict(monthly=(15, 30), yearly=(1, 10)), (0.1, 0.0)),
        (dict(monthly=(7, 10), yearly=(1, 10)), (0.0, 0.1)),
        (dict(prepaid=(7, 10), yearly=(1, 10)), (0.1, 0.0)),
    ],
)
def test_churn_shift_decomposes_into_mix_and_rate_effects(spark, counts, effects):
    report = decompose_churn_shift(
        make_contract_churn_df(spark, monthly=(5, 10), yearly=(1, 10)),
        make_contract_churn_df(spark, **counts),
    )
    assert_same_rows(
        report.filter("feature = 'contract'"), [("contract", 0.3, 0.4, *effects)]
    )


@pytest.mark.parametrize(
    ("churners", "z_score", "outcome"),
    [(30, -4.0, "worse"), (55, 1.0, "alike"), (70, 4.0, "better")],
)
def test_challenger_differs_from_champion_only_when_statistically_significant(
    spark, churners, z_score, outcome
):
    records_df = table(
        spark, [record(i, churn=label) for i, label in enumerate(labels(churners, 100))]
    )
    *challengers, champion = (
        make_constant_model(spark, p, version)
        for version, p in enumerate([0.2, 0.6, 0.8], 1)
    )
    disagreeing_model_row = (
        1,
        100,
        churners,
        100 - churners,
        z_score / 10,
        z_score,
        outcome,
    )
    report = compare_to_champion(records_df, champion, ModelPanel(challengers))
    assert_same_rows(
        report, [disagreeing_model_row, (2, 100, 0, 0, 0.0, None, "alike")]
    )


def test_split_leakage_counts_only_non_null_customer_ids_seen_in_training(spark):
    train_df = table(
        spark,
        [
            record(i, customer_id=customer)
            for i, customer in enumerate(["a", "a", "b", None])
        ],
    )
    pairs = [("a", "No"), ("a", "No"), ("c", "Yes"), (None, "No")]
    test_df = table(
        spark,
        [
            record(i, customer_id=customer, churn=label)
            for i, (customer, label) in enumerate(pairs, 10)
        ],
    )
    assert_same_rows(
        split_leakage(train_df, test_df, make_constant_model(spark, 0.8)),
        [(True, 1, 2, 1.0), (False, 1, 2, 0.5)],
    )
