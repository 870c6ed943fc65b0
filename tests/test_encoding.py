import math
from dataclasses import replace
from datetime import timedelta

import pytest

from staywatch.operators import categories, lookup
from staywatch.operators.categories import (
    CategoryDictionary,
    ListedCategories,
    TabledCategories,
)
from staywatch.operators.encoding import encode_fractional, fit_encoder
from staywatch.operators.panel import ModelPanel
from staywatch.sources.tables import requests_schema
from tests.builders import START, TEXTS, column, model, record, request, table
from tests.comparison import assert_same_rows


def collect_column(df, column_name):
    return [row[column_name] for row in df.orderBy("row_id").collect()]


def make_df_with_values(spark, column_name, values):
    return table(
        spark,
        [record(row_id, **{column_name: value}) for row_id, value in enumerate(values)],
    )


def test_category_codes_follow_code_point_order_with_nulls_first(spark):
    df = make_df_with_values(
        spark, "market", ["b", "B", None, "a", "", "\U0001f4cd", "\uff2b", "b"]
    )
    encoded_df = fit_encoder(df).transform(df)
    assert collect_column(encoded_df, "market") == [5, 3, 1, 4, 2, 7, 6, 5]
    assert collect_column(encode_fractional(df), "market") == [3, 1, -1, 2, 0, 5, 4, 3]
    assert "customer_id" not in encoded_df.columns


@pytest.mark.parametrize(
    ("totals", "expected"),
    [
        (["1.9", "2.9", " "], [1, 2, 1]),
        (["-1.9", "-2.9", "1e3"], [-1, -2, -1]),
        ([" ", None], [None, None]),
    ],
)
def test_totals_and_imputed_mean_are_truncated_toward_zero(spark, totals, expected):
    df = make_df_with_values(spark, "total_charges", totals)
    assert collect_column(fit_encoder(df).transform(df), "total_charges") == expected


def test_fractional_encoding_imputes_missing_values_with_mean_total(spark):
    incomplete_record = record(
        3, total_charges="NaN", tenure=None, monthly_charges=math.nan
    )
    df = table(
        spark,
        [
            record(1, total_charges="1.5"),
            record(2, total_charges="3e0"),
            incomplete_record,
        ],
    )
    imputed = encode_fractional(df).filter("row_id = 3").first()
    assert (
        imputed.support_calls == 1
        and imputed.tenure == imputed.monthly_charges == imputed.total_charges == 2.25
    )


def test_fitted_category_codes_are_stable_on_new_data(spark):
    encoder = fit_encoder(make_df_with_values(spark, "market", ["a", "b", "c"]))
    assert collect_column(
        encoder.transform(make_df_with_values(spark, "market", ["b", "c", "d", None])),
        "market",
    ) == [2, 3, 0, 0]


@pytest.mark.parametrize("scanned_bytes", [categories.SCANNED_BYTES, 0])
@pytest.mark.parametrize(
    "known",
    [
        (),
        (None,),
        ("",),
        ("b,c",),
        ("b", "c"),
        ("a", None, "b,c", "a", "", None, "b,c"),
    ],
)
def test_in_memory_categories_use_first_exact_match(
    spark, monkeypatch, known, scanned_bytes
):
    monkeypatch.setattr(categories, "SCANNED_BYTES", scanned_bytes)
    texts = [*TEXTS, "b", "c", ","]
    df, code = ListedCategories(known).encode(
        column(spark, texts, "string"), "x", "helper"
    )
    assert collect_column(df.withColumn("code", code), "code") == [
        known.index(x) + 1 if x in known else 0 for x in texts
    ]


@pytest.fixture
def free_text(spark):
    return make_df_with_values(
        spark, "tariff", [*TEXTS, *["hot"] * 150, *(f"note {i}" for i in range(300))]
    )


@pytest.fixture
def tight_memory(monkeypatch):
    """Return a function that lowers the in-memory and broadcast limits so a few hundred values exceed both."""

    def lower_limits():
        monkeypatch.setattr(categories, "LISTED_BYTES", 1000)
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 2000)

    return lower_limits


def test_dataframe_backed_codes_match_in_memory_codes(
    free_text, tight_memory, many_partitions
):
    in_memory_encoder = fit_encoder(free_text)
    dictionary_df = CategoryDictionary(free_text, ["market", "tariff"]).table()
    tight_memory()
    encoder = fit_encoder(free_text)
    assert isinstance(encoder.categories["tariff"], TabledCategories)
    assert isinstance(encoder.categories["market"], ListedCategories)
    assert encoder.categories["tariff"].code_of("hot") == in_memory_encoder.categories[
        "tariff"
    ].code_of("hot")
    assert_same_rows(
        encoder.transform(free_text), in_memory_encoder.transform(free_text)
    )
    assert_same_rows(
        CategoryDictionary(free_text, ["market", "tariff"]).table(), dictionary_df
    )


def test_model_with_dataframe_backed_codes_reloads_and_scores_alone_and_in_panel(
    spark, store, free_text, tight_memory
):
    small_model = model(spark, 1, w_tariff=0.5, cats_tariff=["x", "hot"])
    large_model = replace(
        model(spark, 2, w_tariff=0.01), encoder=fit_encoder(free_text).for_features()
    )
    score_cols = ["margin", "prediction", "p_stay"]
    expected = [
        m.score(free_text).select("row_id", m.version_column(), *score_cols).collect()
        for m in (small_model, large_model)
    ]
    tight_memory()
    store.import_models(
        [
            small_model,
            replace(large_model, encoder=fit_encoder(free_text).for_features()),
        ]
    )
    reloaded = store.load()
    assert isinstance(reloaded.encoder.categories["tariff"], TabledCategories)
    assert_same_rows(
        reloaded.score(free_text).select(
            "row_id", reloaded.version_column(), *score_cols
        ),
        expected[1],
    )
    assert_same_rows(
        ModelPanel([reloaded, small_model]).score_each(free_text, ["row_id"]),
        expected[0] + expected[1],
    )


def test_scores_match_formula_and_are_null_for_incomplete_records(spark):
    df = table(
        spark,
        [
            record(1, total_charges=" "),
            record(2, tenure=20, total_charges="0"),
            record(3, tenure=None),
        ],
    )
    scored_df = (
        model(spark, w_total_charges=0.01)
        .score(df)
        .select("margin", "prediction", "p_stay")
    )
    assert_same_rows(
        scored_df,
        [(1.4, "Yes", 1 / (1 + math.exp(2.1))), (0.0, "No", 0.5), (None, None, None)],
    )


def test_score_as_of_uses_highest_version_registered_at_request_time(spark):
    hours = {1: 1, 2: 5, 3: 3}
    panel = ModelPanel(
        model(spark, version, registered_at=START + timedelta(hours=h))
        for version, h in hours.items()
    )
    requests_df = table(
        spark, [request(hour, hour) for hour in range(7)], requests_schema()
    )
    scored_rows = (
        panel.score_as_of(requests_df, "received_at", ["request_id"])
        .orderBy("request_id")
        .collect()
    )
    assert [row.model_version for row in scored_rows] == [None, 1, 1, 3, 3, 3, 3]
    assert {
        row.margin
        for row in ModelPanel([]).score_as_of(requests_df, "received_at", []).collect()
    } == {None}
