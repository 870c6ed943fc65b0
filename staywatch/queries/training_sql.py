"""Reference DuckDB SQL for the only query in :mod:`staywatch.queries.training` that does not fit a model."""

from staywatch.queries.shared_sql import LATEST_MODEL, USABLE, scored, with_split

REGISTRY_AFTER_EVALUATION = f"""
    WITH older AS (FROM model_versions WHERE model_version < (SELECT max(model_version) FROM model_versions))
    SELECT (SELECT coalesce(max(model_version), 0) + 1 FROM older) AS model_version,
        (SELECT run_id FROM {LATEST_MODEL}) AS run_id, true AS is_latest,
        count(*) AS test_rows, avg((prediction = churn)::INTEGER) AS test_accuracy
    FROM {scored(with_split("subscribers_current"), f"split = 'test' AND {USABLE}")}
    UNION ALL SELECT model_version, run_id, false, NULL, NULL FROM older"""
