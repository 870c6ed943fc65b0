"""Reference DuckDB SQL for the queries in :mod:`staywatch.queries.ingestion`."""

from staywatch.queries.shared_sql import (
    COMPLETE,
    LABELLED,
    NUMBER_PATTERN,
    NUMERIC_FEATURES,
    RECORD_COLUMNS,
    SNAPSHOTS,
    TEXT_FEATURES,
    INTEGER_TOTAL,
    expand_template,
    last_per_customer,
    finite_double_sql,
    union_all_sql,
)

_FIELD = '"(?:[^"]|"")*"|[^",]*'
NULL_MARKERS = """'', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"""
TEXT_COLUMNS = ("customer_id", *TEXT_FEATURES, "total_charges", "churn")
_UNQUOTED = """CASE WHEN starts_with(f[#], '"') THEN replace(f[#][2:-2], '""', '"') ELSE f[#] END AS @"""

_EXPORT_FIELDS = f"""(
    SELECT line_id AS row_id, file_name, {expand_template(_UNQUOTED, RECORD_COLUMNS)}
    FROM (SELECT *, regexp_extract_all(line_text || ',', '({_FIELD}),', 1) AS f FROM export_lines
        WHERE line_no <> 1 AND regexp_full_match(line_text, '({_FIELD})(,({_FIELD})){{11}}')))"""

STAGED_RECORDS = f"""
    WITH marks(mark) AS (SELECT unnest([{NULL_MARKERS}]))
    SELECT * EXCLUDE (file_name) REPLACE (
        {expand_template("CASE WHEN @ NOT IN (FROM marks) THEN @ END AS @", TEXT_COLUMNS)},
        {expand_template(f"CASE WHEN {finite_double_sql('@')} % 1 = 0 THEN TRY_CAST({finite_double_sql('@')} AS INTEGER) END AS @", NUMERIC_FEATURES[:2])},
        {finite_double_sql("monthly_charges")} AS monthly_charges)
    FROM {_EXPORT_FIELDS}"""

EXPORT_TYPES = f"""
    WITH cells AS (
        SELECT *, regexp_full_match(field, '[+-]?[0-9]+') AS is_digits
        FROM (UNPIVOT {_EXPORT_FIELDS} ON {expand_template("@", RECORD_COLUMNS)} INTO NAME column_name VALUE field))
    SELECT file_name, column_name, count(*) AS data_rows, count(*) FILTER (field = '') AS empty_rows,
        CASE WHEN bool_and(is_digits AND TRY_CAST(field AS INTEGER) IS NOT NULL) FILTER (field <> '') THEN 'int'
            WHEN bool_and(is_digits AND TRY_CAST(field AS BIGINT) IS NOT NULL) FILTER (field <> '') THEN 'bigint'
            WHEN bool_and(regexp_matches(field, '{NUMBER_PATTERN}')) FILTER (field <> '') THEN 'double'
            ELSE 'string' END AS inferred_type
    FROM cells GROUP BY ALL"""

RECORDS_AS_EXPORTED = f"""
    SELECT * REPLACE ({expand_template("nullif(@, '') AS @", TEXT_COLUMNS)},
        CASE WHEN NOT isnan(monthly_charges) THEN monthly_charges END AS monthly_charges)
    FROM subscribers_current"""

MERGED_CUSTOMERS = f"""
    SELECT {expand_template("@", RECORD_COLUMNS)}, row_id AS source_row_id, feed_date
    FROM (FROM daily_feed UNION ALL BY NAME FROM subscribers_current) WHERE customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY feed_date DESC NULLS LAST, loaded_at DESC NULLS LAST, row_id DESC)"""

PROMOTED_RECORDS = "SELECT * FROM subscribers_candidate"

_RULE_FAILURE_COUNTS = f"""
    SELECT '@' AS snapshot, count(*) AS row_count,
        count(*) FILTER (customer_id IS NULL) AS no_customer_id,
        count(*) FILTER (copies > 1) AS repeated_customer_id,
        count(*) FILTER (NOT {COMPLETE}) AS incomplete,
        count(*) FILTER (NOT {LABELLED}) AS unlabelled,
        count(*) FILTER ({INTEGER_TOTAL} IS NULL) AS missing_total
    FROM (SELECT *, count(customer_id) OVER (PARTITION BY customer_id) AS copies FROM subscribers_@)"""

RULE_FAILURES = f"""
    SELECT snapshot, rule_name, row_count, failed_rows, failed_rows / nullif(row_count, 0) AS failed_share
    FROM (UNPIVOT ({union_all_sql(_RULE_FAILURE_COUNTS, SNAPSHOTS)}) ON COLUMNS(* EXCLUDE (snapshot, row_count))
        INTO NAME rule_name VALUE failed_rows)"""

NUMERIC_PROFILE = " UNION ALL ".join(
    f"""SELECT '{snapshot}' AS snapshot, '{feature}' AS feature, count(*) AS row_count,
        count(*) - count(x) AS missing_rows, avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value
        FROM (SELECT {finite_double_sql(feature)} AS x FROM subscribers_{snapshot})"""
    for snapshot in SNAPSHOTS
    for feature in NUMERIC_FEATURES
)

_SELECT_AS_NUMERIC = f"SELECT * REPLACE ({expand_template(finite_double_sql('@') + ' AS @', NUMERIC_FEATURES)})"

CUSTOMER_CHANGES = f"""
    WITH pairs AS (
        SELECT customer_id, a.row_id AS current_row_id, b.row_id AS candidate_row_id,
            concat_ws(',', {expand_template("CASE WHEN a.@ IS DISTINCT FROM b.@ THEN '@' END", RECORD_COLUMNS[1:])}) AS differing
        FROM ({_SELECT_AS_NUMERIC} FROM {last_per_customer("subscribers_current")}) a
        FULL JOIN ({_SELECT_AS_NUMERIC} FROM {last_per_customer("subscribers_candidate")}) b USING (customer_id))
    SELECT customer_id,
        CASE WHEN current_row_id IS NULL THEN 'added' WHEN candidate_row_id IS NULL THEN 'removed'
            WHEN differing = '' THEN 'same' ELSE 'changed' END AS status,
        CASE WHEN status = 'changed' THEN differing END AS changed_columns, current_row_id, candidate_row_id
    FROM pairs"""
