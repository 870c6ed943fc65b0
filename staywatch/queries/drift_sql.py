"""DuckDB SQL equivalents of the queries in :mod:`staywatch.queries.drift`."""

from staywatch.queries.preparation_sql import PERTURBED_RECORDS
from staywatch.queries.shared_sql import (
    ALL_MODELS,
    CATEGORICAL_COLUMNS,
    COMPLETE,
    DISTINCT_FEED,
    FEATURES,
    LABELLED,
    LATEST_MODEL,
    NUMERIC_FEATURES,
    SERVED_REQUESTS,
    TEXT_FEATURES,
    USABLE,
    INTEGER_TOTAL,
    uniform_draw_sql,
    finite_double_sql,
    psi,
    psi_bins,
    scored,
    smoothed_share,
    union_all_sql,
    with_refitted_codes,
    with_scores,
    with_split,
)

_CURRENT = scored("subscribers_current", COMPLETE)
_CANDIDATE = scored("subscribers_candidate", COMPLETE)
_BIN_METRICS = (
    "baseline_rows, candidate_rows, baseline_share, candidate_share, psi_term"
)

# The null placeholder is not counted, but it keeps its group in the result when a table is empty.
_UNION_NULL_ROW = "UNION ALL SELECT 0, NULL"


def _scored_with_refitted_codes(snapshot: str, models: str) -> str:
    return with_scores(
        f"{with_refitted_codes(with_split('subscribers_' + snapshot))}, {models}"
    )


def _test_scores(snapshot: str) -> str:
    return f"SELECT 0, p_stay FROM {_scored_with_refitted_codes(snapshot, LATEST_MODEL)} WHERE split = 'test' {_UNION_NULL_ROW}"


GATE_DECISIONS = union_all_sql(
    f"""SELECT '@' AS snapshot, (SELECT model_version FROM {LATEST_MODEL}) AS model_version, * EXCLUDE (g)
    FROM {psi(_test_scores("current"), _test_scores("@"))}""",
    ["initial", "candidate"],
)

_SAVED_TEST_SCORES = [
    f"SELECT 0, p_stay FROM {scored(with_split(table))} WHERE split = 'test' {_UNION_NULL_ROW}"
    for table in ("subscribers_current", "subscribers_disturbed")
]

DRILL_DECISIONS = f"""
    WITH subscribers_disturbed AS MATERIALIZED ({PERTURBED_RECORDS})
    SELECT false AS saved_codes, * EXCLUDE (g) FROM {psi(_test_scores("current"), _test_scores("disturbed"))}
    UNION ALL SELECT true, * EXCLUDE (g) FROM {psi(*_SAVED_TEST_SCORES)}"""

SCORE_BINS = f"""
    SELECT bin_no, if(bin_no = 1, lo - 0.0001e0, lo + (hi - lo) * (bin_no - 1) / 10) AS lower_edge,
        if(bin_no = 10, hi + 0.0001e0, lo + (hi - lo) * bin_no / 10) AS upper_edge, {_BIN_METRICS}
    FROM {psi_bins(f"SELECT 0, p_stay FROM {_CURRENT}", f"SELECT 0, p_stay FROM {_CANDIDATE}")}
    WHERE psi_term IS NOT NULL"""

SCORE_BIN_TOTALS = f"""
    SELECT (SELECT count(*) FROM {_CURRENT}) AS baseline_rows, (SELECT count(*) FROM {_CANDIDATE}) AS candidate_rows,
        sum(baseline_share) AS baseline_share, sum(candidate_share) AS candidate_share, sum(psi_term) AS psi
    FROM {psi_bins(f"SELECT 0, p_stay FROM {_CURRENT}", f"SELECT 0, p_stay FROM {_CANDIDATE}")}"""

MARKET_DRIFT = f"""
    SELECT * RENAME (g AS market)
    FROM {psi(f"SELECT market, p_stay FROM {_CURRENT}", f"SELECT market, p_stay FROM {_CANDIDATE}")}"""

DAILY_FEED_DRIFT = f"""
    WITH days AS MATERIALIZED (SELECT feed_date, p_stay FROM {scored(DISTINCT_FEED, COMPLETE)})
    SELECT * RENAME (g AS feed_date, candidate_rows AS day_rows)
    FROM {psi(f"SELECT feed_date, p_stay FROM {_CURRENT}, (SELECT DISTINCT feed_date FROM days)", "FROM days")}"""

CALLER_DRIFT = f"""
    WITH served AS MATERIALIZED (SELECT struct_pack(model_version, caller) AS g, p_stay FROM {SERVED_REQUESTS}),
    baseline AS (
        SELECT g, p_stay FROM {scored("subscribers_current", COMPLETE, ALL_MODELS)}
        JOIN (SELECT DISTINCT g FROM served) ON g.model_version = model_version)
    SELECT g.model_version, g.caller, candidate_rows AS requests, psi, drifted
    FROM {psi("FROM baseline", "FROM served")}"""

_SIDES = ("current", "candidate")
_SAVED_CODE_SCORES = [
    f"SELECT model_version, p_stay FROM {scored('subscribers_' + snapshot, models=ALL_MODELS)}"
    for snapshot in _SIDES
]
_REFITTED_CODE_SCORES = [
    f"SELECT model_version, p_stay FROM {_scored_with_refitted_codes(snapshot, ALL_MODELS)}"
    for snapshot in _SIDES
]

SAVED_AND_REFITTED_DRIFT = f"""
    SELECT model_version, a.psi AS psi_saved, b.psi AS psi_refit,
        coalesce(a.drifted, false) = coalesce(b.drifted, false) AS same_decision
    FROM model_versions LEFT JOIN {psi(*_SAVED_CODE_SCORES)} a ON a.g = model_version
    LEFT JOIN {psi(*_REFITTED_CODE_SCORES)} b ON b.g = model_version"""


def _numeric_drift(feature: str) -> str:
    value_expr = (
        INTEGER_TOTAL if feature == "total_charges" else finite_double_sql(feature)
    )
    snapshot_queries = (
        f"SELECT 0, {value_expr} FROM subscribers_{snapshot} {_UNION_NULL_ROW}"
        for snapshot in _SIDES
    )
    return f"SELECT '{feature}' AS feature, * EXCLUDE (g) FROM {psi(*snapshot_queries)}"


NUMERIC_FEATURE_DRIFT = " UNION ALL ".join(map(_numeric_drift, NUMERIC_FEATURES))

NUMERIC_FEATURE_DISTANCES = union_all_sql(
    f"""SELECT '@' AS feature, coalesce(sum(a), 0)::BIGINT AS baseline_rows,
        coalesce(sum(b), 0)::BIGINT AS candidate_rows, max(gap) AS ks_distance, sum(gap * width) AS wasserstein_distance
    FROM (SELECT a, b, coalesce(lead(x) OVER up - x, 0) AS width,
            abs(sum(a) OVER up / nullif(sum(a) OVER (), 0) - sum(b) OVER up / nullif(sum(b) OVER (), 0)) AS gap
        FROM (SELECT x, count(*) FILTER (side = 0) AS a, count(*) FILTER (side = 1) AS b
            FROM (SELECT {finite_double_sql("@")} AS x, 0 AS side FROM subscribers_current
                UNION ALL SELECT {finite_double_sql("@")}, 1 FROM subscribers_candidate)
            WHERE x IS NOT NULL GROUP BY x)
        WINDOW up AS (ORDER BY x))""",
    NUMERIC_FEATURES,
)

CATEGORY_DRIFT = union_all_sql(
    f"""SELECT '@' AS feature, count(*) AS categories, sum((p - q) * ln(p / q)) AS psi,
        coalesce(psi > 0.1, false) AS drifted
    FROM (SELECT {smoothed_share("count(*) FILTER (side = 0)", "(SELECT count(*) FROM subscribers_current)")} AS p,
            {smoothed_share("count(*) FILTER (side = 1)", "(SELECT count(*) FROM subscribers_candidate)")} AS q
        FROM (SELECT @, 0 AS side FROM subscribers_current UNION ALL SELECT @, 1 FROM subscribers_candidate)
        GROUP BY @)""",
    CATEGORICAL_COLUMNS,
)

_MEANS = f"""SELECT '@' AS feature, w_@ AS weight, (SELECT avg(x_@) FROM a) AS baseline_mean,
    (SELECT avg(x_@) FROM b) AS candidate_mean FROM {LATEST_MODEL}"""

MARGIN_SHIFTS = f"""
    WITH a AS {_CURRENT}, b AS {_CANDIDATE}
    SELECT *, weight * (candidate_mean - baseline_mean) AS margin_shift FROM ({union_all_sql(_MEANS, FEATURES)})"""

GATE_SENSITIVITY = f"""
    WITH settings AS (
        SELECT struct_pack(chance_percent, bias, noise_scale) AS g
        FROM unnest([30, 100]) a(chance_percent), unnest([-1, 0, 1]) b(bias), unnest([10, 20, 40]) c(noise_scale)),
    shifted AS (
        SELECT tenure AS old_tenure, * REPLACE (if({uniform_draw_sql("tenure", "gate")} < g.chance_percent / 100,
            greatest(0, tenure + trunc((g.bias - 1 + 2 * {uniform_draw_sql("tenure", "noise")}) * g.noise_scale)),
            tenure) AS tenure)
        FROM subscribers_current, settings WHERE {COMPLETE})
    SELECT g.chance_percent, g.bias, g.noise_scale,
        (SELECT count(*) FROM shifted WHERE shifted.g = settings.g AND tenure <> old_tenure) AS changed_rows,
        psi, coalesce(drifted, false) AS drifted
    FROM settings LEFT JOIN
        {psi(f"SELECT g, p_stay FROM {_CURRENT}, settings", f"SELECT g, p_stay FROM {scored('shifted')}")} USING (g)"""

_PRICES = (
    "SELECT 0, o_totalprice FROM orders WHERE isfinite(o_totalprice) AND o_orderdate"
)

ORDER_VALUE_BINS = f"""
    SELECT bin_no, {_BIN_METRICS} FROM {psi_bins(f"{_PRICES} < '1998-01-01'", f"{_PRICES} >= '1998-01-01'")}
    WHERE psi_term IS NOT NULL"""

DAILY_ACCURACY_SHORTFALL = f"""
    WITH judged AS (
        SELECT feed_date, (prediction = churn)::INTEGER AS correct,
            CASE prediction WHEN 'Yes' THEN 1 - p_stay ELSE p_stay END AS promised FROM {scored(DISTINCT_FEED, USABLE)})
    SELECT feed_date, count(*) AS row_count, avg(promised) AS expected_accuracy, avg(correct) AS accuracy,
        (sum(correct) - sum(promised)) / nullif(sqrt(sum(promised * (1 - promised))), 0) AS z_score,
        coalesce(z_score < -3, false) AS degraded
    FROM judged GROUP BY feed_date"""


def _churn_by_value(table: str) -> str:
    return f"""(SELECT @ AS category, count(*) / sum(count(*)) OVER () AS weight, avg((churn = 'Yes')::INTEGER) AS rate
        FROM {table} WHERE {LABELLED} GROUP BY @)"""


_CHURN_SHIFT = f"""
    SELECT '@' AS feature, sum(a.weight * a.rate) AS baseline_rate, sum(b.weight * b.rate) AS candidate_rate,
        CASE WHEN candidate_rate - baseline_rate IS NOT NULL
            THEN coalesce(sum((a.weight + b.weight) / 2 * (b.rate - a.rate)), 0) END AS rate_effect
    FROM {_churn_by_value("subscribers_current")} a
    FULL JOIN {_churn_by_value("subscribers_candidate")} b ON a.category IS NOT DISTINCT FROM b.category
    HAVING count(*) > 0"""

CHURN_SHIFTS = f"""
    SELECT * EXCLUDE (rate_effect), candidate_rate - baseline_rate - rate_effect AS mix_effect, rate_effect
    FROM ({union_all_sql(_CHURN_SHIFT, TEXT_FEATURES)})"""
