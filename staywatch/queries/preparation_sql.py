"""Reference DuckDB SQL for the queries in :mod:`staywatch.queries.preparation`."""

from staywatch.queries.shared_sql import (
    CATEGORICAL_COLUMNS,
    DISTINCT_REQUESTS,
    FEATURES,
    NUMERIC_FEATURES,
    RECORD_COLUMNS,
    TEXT_FEATURES,
    INTEGER_TOTAL,
    dictionary,
    uniform_draw_sql,
    expand_template,
    finite_double_sql,
    union_all_sql,
    with_refitted_codes,
    with_saved_codes,
    with_split,
)

_ENCODED_RECORD = expand_template("x_@ AS @", RECORD_COLUMNS[1:])

ENCODED_CURRENT = f"SELECT row_id, {_ENCODED_RECORD} FROM {with_refitted_codes('subscribers_current')}"

ENCODED_CANDIDATE = f"SELECT row_id, {_ENCODED_RECORD} FROM {with_refitted_codes('subscribers_candidate')}"

SPLIT_CURRENT = f"SELECT row_id, split, {_ENCODED_RECORD} FROM {with_refitted_codes(with_split('subscribers_current'))}"

FRACTIONALLY_ENCODED = f"""
    SELECT * EXCLUDE (customer_id) REPLACE (
        {expand_template("if(@ IS NULL, -1, dense_rank() OVER (ORDER BY @ NULLS LAST) - 1)::INTEGER AS @", CATEGORICAL_COLUMNS)},
        {expand_template(f"coalesce({finite_double_sql('@')}, avg({finite_double_sql('total_charges')}) OVER ()) AS @", NUMERIC_FEATURES)})
    FROM subscribers_initial"""

ENCODED_WITH_SAVED_CODES = f"""
    SELECT row_id, {expand_template("x_@ AS @", FEATURES)}, {expand_template("(x_@ = 0)::INTEGER", TEXT_FEATURES, " + ")} AS unseen_features,
        {INTEGER_TOTAL} IS NULL AS total_filled
    FROM {with_saved_codes("subscribers_candidate")}"""

CATEGORY_CODES = f"SELECT * FROM {dictionary('subscribers_current')}"

CODE_SHIFTS = f"""
    SELECT coalesce(a.column_name, b.column_name) AS column_name, coalesce(a.category, b.category) AS category,
        a.code AS current_code, b.code AS candidate_code,
        CASE WHEN a.code IS NULL THEN 'new' WHEN b.code IS NULL THEN 'gone' ELSE 'shifted' END AS status,
        coalesce(b.row_count, 0) AS candidate_rows
    FROM {dictionary("subscribers_current")} a FULL JOIN {dictionary("subscribers_candidate")} b
        ON a.column_name = b.column_name AND a.category IS NOT DISTINCT FROM b.category
    WHERE a.code IS DISTINCT FROM b.code"""

_DAILY_VALUES = """SELECT received_at::DATE AS request_date, '@' AS feature, @ AS v, x_@ = 0 AS unseen, count(*) AS n
    FROM encoded GROUP BY ALL"""

UNSEEN_CATEGORIES = f"""
    WITH encoded AS {with_saved_codes(DISTINCT_REQUESTS)}
    SELECT request_date, feature, sum(n)::BIGINT AS requests, sum(if(unseen, n, 0))::BIGINT AS unseen_requests,
        unseen_requests / requests AS unseen_share, count(*) FILTER (unseen) AS unseen_values,
        first(v ORDER BY n DESC, v) FILTER (unseen AND v IS NOT NULL) AS top_unseen
    FROM ({union_all_sql(_DAILY_VALUES, TEXT_FEATURES)}) GROUP BY request_date, feature"""

_SELECTED = f"{uniform_draw_sql('@', 'gate')} < 0.3e0"
_NOISE = f"(2 * {uniform_draw_sql('@', 'noise')} - 1)"
_RESAMPLED_CATEGORY = f"""if({_SELECTED} AND len(all_@) > 0,
    all_@[floor({uniform_draw_sql("@", "choice")} * len(all_@))::BIGINT + 1], @) AS @"""
_PERTURBED_FRACTIONAL = f"if({_SELECTED}, greatest(0, floor(100 * (@ + {_NOISE} * 0.1e0 * mean_@) + 0.5) / 100), @) AS @"
_PERTURBED_INTEGER = (
    f"if({_SELECTED}, greatest(0, @ + trunc({_NOISE} * 10)::INTEGER), @) AS @"
)
_RESAMPLED_COLUMNS = ("customer_id", *CATEGORICAL_COLUMNS)

PERTURBED_RECORDS = f"""
    WITH numbers AS (SELECT * REPLACE ({expand_template(finite_double_sql("@") + " AS @", NUMERIC_FEATURES[2:])}) FROM subscribers_initial),
    facts AS (
        SELECT {expand_template("avg(@) AS mean_@", NUMERIC_FEATURES[2:])},
            {expand_template("list(DISTINCT @ ORDER BY @) FILTER (@ IS NOT NULL) AS all_@", _RESAMPLED_COLUMNS)} FROM numbers)
    SELECT numbers.* REPLACE (
        {expand_template(_RESAMPLED_CATEGORY, _RESAMPLED_COLUMNS)}, {expand_template(_PERTURBED_FRACTIONAL, NUMERIC_FEATURES[2:])}, {expand_template(_PERTURBED_INTEGER, ["tenure"])})
    FROM numbers, facts"""
