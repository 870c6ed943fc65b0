import math

import pytest
from pyspark.sql.functions import avg, bool_and, corr, expr

from staywatch.errors import LayoutError
from staywatch.functions.draws import FastRandom, PortableRandom
from staywatch.operators import categories
from staywatch.operators.perturbation import Perturbation, perturb
from staywatch.sources.local import create_local_df
from tests.comparison import assert_same_rows

SCHEMA = "id bigint, bill double, months int, plan string, blank string"
EDGE_CASE_ROWS = [
    (1, -500.0, -50, "a", None),
    (2, None, None, None, None),
    (3, math.nan, 2**31 - 1, "a", None),
]


def apply_perturbation(df, **settings):
    return perturb(
        df, "id", Perturbation(fractional=["bill"], whole=["months"], **settings)
    )


@pytest.fixture
def many(spark):
    return spark.range(20_000).selectExpr(
        "id", "100e0 AS bill", "50 AS months", "if(id = 0, 'rare', 'usual') AS plan"
    )


def test_portable_random_matches_documented_value(spark):
    assert (
        spark.range(7, 8).select(PortableRandom("id").uniform("split")).first()[0]
        == 0.5374163932087754
    )


@pytest.mark.parametrize("draws", [PortableRandom("id"), FastRandom("id")])
def test_random_streams_are_uniform_and_independent(many, draws):
    a, b = draws.uniform("a"), draws.uniform("b")
    checks = [
        bool_and(draws.happens("a", probability) == (a < probability))
        for probability in (0, 0.01, 0.3, 1)
    ]
    mean, correlation, *check_results = many.agg(avg(a), corr(a, b), *checks).first()
    assert (mean, correlation) == pytest.approx((0.5, 0), abs=0.02) and all(
        check_results
    )


def test_zero_probability_only_converts_nan_to_null(spark):
    result_df = apply_perturbation(
        create_local_df(spark, EDGE_CASE_ROWS, SCHEMA), chance=0
    )
    assert_same_rows(result_df, [*EDGE_CASE_ROWS[:2], (3, None, 2**31 - 1, "a", None)])


def test_perturbed_numbers_are_never_null_negative_or_out_of_range(spark):
    perturbed_df = apply_perturbation(
        create_local_df(spark, EDGE_CASE_ROWS, SCHEMA), chance=1, bias=1
    )
    assert_same_rows(
        perturbed_df,
        [
            (1, 0.0, 0, "a", None),
            (2, 0.0, 0, "a", None),
            (3, 0.0, 2**31 - 1, "a", None),
        ],
    )


@pytest.mark.parametrize("portable", [True, False])
def test_noise_and_resampled_categories_match_expected_distributions(many, portable):
    perturbed = apply_perturbation(many, bias=1, portable=portable).toPandas()
    assert (perturbed.bill != 100).mean() == pytest.approx(0.3, abs=0.015)
    assert perturbed.bill.between(
        100, 120
    ).all() and perturbed.bill.mean() == pytest.approx(103, abs=0.2)
    assert set(perturbed.months) == set(range(50, 70))
    assert (perturbed.plan == "rare").mean() == pytest.approx(0.15, abs=0.012)


def test_result_depends_on_seed_but_not_on_partitioning(many):
    df = many.where("id < 300")
    first_run = apply_perturbation(df).collect()
    assert_same_rows(apply_perturbation(df.repartition(5)), first_run)
    assert sorted(apply_perturbation(df, seed=1).collect()) != sorted(first_run)


def test_missing_column_is_named_in_error(many):
    with pytest.raises(LayoutError, match="no column named months"):
        apply_perturbation(many.drop("months"))


def test_excluded_columns_are_unchanged(many):
    assert_same_rows(
        apply_perturbation(many, chance=1, exclude=["bill", "plan"]).drop("months"),
        many.drop("months"),
    )


def test_high_cardinality_fallback_resamples_identically(
    many, monkeypatch, many_partitions
):
    df = many.where("id < 500").withColumn("plan", expr("nullif(string(id), '3')"))
    expected = apply_perturbation(df).collect()
    monkeypatch.setattr(categories, "LISTED_BYTES", 100)
    assert_same_rows(apply_perturbation(df), expected)
