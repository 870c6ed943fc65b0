"""Shared helpers for the reference DuckDB SQL. Each function returns a query or SQL fragment.

This SQL is a specification for tests. It implements the definitions as literally as possible, using
global sorts and cross joins, and shares no code with the Spark jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

TEXT_FEATURES = ("market", "tariff", "contract", "internet", "payment", "paperless")
NUMERIC_FEATURES = ("support_calls", "tenure", "monthly_charges", "total_charges")
FEATURES = (*TEXT_FEATURES, *NUMERIC_FEATURES)
CATEGORICAL_COLUMNS = (*TEXT_FEATURES, "churn")
RECORD_COLUMNS = ("customer_id", *FEATURES, "churn")
SNAPSHOTS = ("initial", "current", "candidate")

COMPLETE = "(support_calls IS NOT NULL AND tenure IS NOT NULL AND coalesce(isfinite(monthly_charges), false))"
LABELLED = "coalesce(churn IN ('Yes', 'No'), false)"
USABLE = f"({COMPLETE} AND {LABELLED})"

ALL_MODELS = "model_versions"
LATEST_MODEL = "(SELECT * FROM model_versions ORDER BY model_version DESC LIMIT 1)"
DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM score_requests)"
DISTINCT_FEED = "(SELECT DISTINCT * FROM daily_feed)"

NUMBER_PATTERN = r"^[ \t\n\r\f\v]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\r\f\v]*$"


def expand_template(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Render the template once per name, replacing ``@`` with the name and ``#`` with its 1-based index."""
    return separator.join(
        template.replace("#", str(index)).replace("@", name)
        for index, name in enumerate(names, 1)
    )


def union_all_sql(template: str, names: Sequence[str]) -> str:
    return expand_template(f"({template})", names, " UNION ALL ")


def finite_double_sql(column: str) -> str:
    """Return an expression that parses a text or numeric column as a double, or NULL if invalid or non-finite."""
    value = (
        f"TRY_CAST(regexp_extract({column}::VARCHAR, '{NUMBER_PATTERN}', 1) AS DOUBLE)"
    )
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


INTEGER_TOTAL = f"""(CASE WHEN typeof(total_charges) <> 'VARCHAR' OR NOT regexp_matches(total_charges::VARCHAR, '[eE]')
    THEN TRY_CAST(trunc({finite_double_sql("total_charges")}) AS INTEGER) END)"""


def with_split(table: str) -> str:
    return f"""(SELECT *, CASE WHEN row_number() OVER (ORDER BY md5('42|split|' || row_id), row_id)
        <= (count(*) OVER () + 4) // 5 THEN 'test' ELSE 'train' END AS split FROM {table})"""


_PASSTHROUGH_FEATURES = f"{expand_template('@ AS x_@', NUMERIC_FEATURES[:2])}, {finite_double_sql('monthly_charges')} AS x_monthly_charges"


def with_refitted_codes(table: str) -> str:
    """Add ``x_<column>`` columns using an encoding fitted on the table itself."""
    return f"""(SELECT *, {expand_template("(dense_rank() OVER (ORDER BY @ NULLS FIRST))::INTEGER AS x_@", CATEGORICAL_COLUMNS)},
        {_PASSTHROUGH_FEATURES}, coalesce({INTEGER_TOTAL}, trunc(avg({INTEGER_TOTAL}) OVER ())::INTEGER) AS x_total_charges
        FROM {table})"""


def with_saved_codes(table: str, models: str = LATEST_MODEL) -> str:
    """Cross join the table with the models and add ``x_<feature>`` columns using each model's saved encoding."""
    return f"""(SELECT *, {expand_template("coalesce(list_position(cats_@, @), 0) AS x_@", TEXT_FEATURES)},
        {_PASSTHROUGH_FEATURES}, coalesce({INTEGER_TOTAL}, total_fill) AS x_total_charges FROM {table}, {models})"""


def with_scores(encoded_table: str) -> str:
    """Add margin, prediction and p_stay to rows containing encoded features and model parameters."""
    return f"""(SELECT *, intercept + {expand_template("w_@ * x_@", FEATURES, " + ")} AS margin,
        CASE WHEN margin > 0 THEN 'Yes' WHEN margin <= 0 THEN 'No' END AS prediction,
        1 / (1 + exp(sigmoid_a * margin + sigmoid_b)) AS p_stay FROM {encoded_table})"""


def scored(table: str, where: str = "true", models: str = LATEST_MODEL) -> str:
    return (
        f"(SELECT * FROM {with_scores(with_saved_codes(table, models))} WHERE {where})"
    )


SERVING_VERSION = "(SELECT max(v.model_version) FROM model_versions v WHERE v.registered_at <= received_at)"
SERVED_REQUESTS = scored(
    f"(SELECT *, {SERVING_VERSION} AS serving FROM {DISTINCT_REQUESTS})",
    f"model_version = serving AND {COMPLETE}",
    ALL_MODELS,
)


def smoothed_share(count: str, total: str) -> str:
    return f"(CASE WHEN {count} > 0 THEN {count} / {total} WHEN {total} > 0 THEN 0.0001e0 END)"


def bin_number_sql(value: str) -> str:
    return "1 + " + " + ".join(
        f"({value} > lo + (hi - lo) * {i} / 10)::INTEGER" for i in range(1, 10)
    )


def psi_bins(baseline: str, candidate: str, range_of: str = "true") -> str:
    """Return a query for ten equal-width population stability index (PSI) bins per group.

    ``baseline`` and ``candidate`` each select (group, value). The ``range_of`` predicate filters
    the rows used to compute the bin range.
    """
    return f"""(
        WITH sides(g, x, is_candidate) AS (
            SELECT *, false FROM ({baseline}) UNION ALL SELECT *, true FROM ({candidate})),
        ranged AS (
            SELECT *, min(x::DOUBLE) FILTER ({range_of}) OVER (PARTITION BY g) AS lo,
                max(x::DOUBLE) FILTER ({range_of}) OVER (PARTITION BY g) AS hi FROM sides),
        counted AS (
            SELECT g, lo, hi, bin_no::INTEGER AS bin_no,
                count(*) FILTER (NOT is_candidate AND {bin_number_sql("x")} = bin_no) AS baseline_rows,
                count(*) FILTER (is_candidate AND {bin_number_sql("x")} = bin_no) AS candidate_rows
            FROM ranged, range(1, 11) bins(bin_no) GROUP BY ALL),
        shares AS (
            SELECT *, {smoothed_share("baseline_rows", "sum(baseline_rows) OVER (PARTITION BY g)")} AS baseline_share,
                {smoothed_share("candidate_rows", "sum(candidate_rows) OVER (PARTITION BY g)")} AS candidate_share FROM counted)
        SELECT *, (baseline_share - candidate_share) * ln(baseline_share / candidate_share) AS psi_term FROM shares)"""


def psi(baseline: str, candidate: str, range_of: str = "true") -> str:
    """Return a query for baseline_rows, candidate_rows, psi and drifted, with one row per group ``g``."""
    return f"""(SELECT g, sum(baseline_rows)::BIGINT AS baseline_rows, sum(candidate_rows)::BIGINT AS candidate_rows,
        sum(psi_term) AS psi, coalesce(sum(psi_term) > 0.1, false) AS drifted
        FROM {psi_bins(baseline, candidate, range_of)} GROUP BY g)"""


def auc(table: str, group_by: str) -> str:
    """Return a query for the exact ROC AUC of each group, computed from the churners' rank sum."""
    return f"""(SELECT {group_by}, count(*) FILTER (churn = 'Yes') AS churners, count(*) AS row_count,
        (sum(mid_rank) FILTER (churn = 'Yes') - churners * (churners + 1) / 2)
            / nullif(churners * (row_count - churners), 0) AS roc_auc
        FROM (SELECT {group_by}, churn, rank() OVER (PARTITION BY {group_by} ORDER BY margin)
            + (count(*) OVER (PARTITION BY {group_by}, margin) - 1) / 2 AS mid_rank FROM {table}) GROUP BY {group_by})"""


def dictionary(table: str) -> str:
    template = f"""SELECT '@' AS column_name, (row_number() OVER (ORDER BY @ NULLS FIRST))::INTEGER AS code,
        @ AS category, count(*) AS row_count FROM {table} GROUP BY @"""
    return f"({union_all_sql(template, CATEGORICAL_COLUMNS)})"


def last_per_customer(table: str) -> str:
    return f"""(SELECT * FROM {table} WHERE customer_id IS NOT NULL
        QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id))"""


def uniform_draw_sql(column: str, salt: str) -> str:
    """Return an expression that hashes the column name, salt and row ID to a uniform value in [0, 1)."""
    return f"(('0x' || substr(md5('42|{column}|{salt}|' || row_id), 1, 13))::BIGINT / 4503599627370496e0)"
