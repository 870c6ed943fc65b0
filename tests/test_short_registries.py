"""Tests for queries against an empty or single-version model registry."""

import pytest

from staywatch.errors import StoreError
from staywatch.queries import evaluation, scoring, streams, training
from staywatch.sources.tables import registry_schema
from tests.builders import registry_row, write_edge_case_tables, write_parquet
from tests.comparison import assert_matches_sql
from tests.test_queries_against_sql import QUERY_SQL


def write_tables_with_versions(folder, versions):
    write_edge_case_tables(folder)
    write_parquet(
        folder / "model_versions.parquet",
        map(registry_row, versions),
        registry_schema(),
    )
    return str(folder)


@pytest.mark.parametrize(
    ("query", "versions"),
    [
        (training.evaluate_and_register, [7]),
        (scoring.prediction_flips, [7]),
        (scoring.prediction_flips, []),
        (evaluation.compare_model_versions, []),
        (evaluation.version_significance, [7]),
        (streams.serve_requests_refresh, []),
    ],
)
def test_query_matches_reference_sql(spark, tmp_path, query, versions):
    data_dir = write_tables_with_versions(tmp_path, versions)
    assert_matches_sql(query(spark, data_dir), QUERY_SQL[query], data_dir)


@pytest.mark.parametrize(
    "query", [scoring.score_batch, evaluation.version_significance]
)
def test_scoring_with_empty_registry_raises_store_error(spark, tmp_path, query):
    with pytest.raises(StoreError, match="holds no model"):
        query(spark, write_tables_with_versions(tmp_path, []))
