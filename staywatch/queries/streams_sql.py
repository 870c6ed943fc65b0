"""Reference DuckDB SQL for the final results of the queries in :mod:`staywatch.queries.streams`."""

from staywatch.queries.ingestion_sql import STAGED_RECORDS
from staywatch.queries.shared_sql import (
    COMPLETE,
    DISTINCT_REQUESTS,
    FEATURES,
    LATEST_MODEL,
    SERVED_REQUESTS,
    SERVING_VERSION,
    USABLE,
    expand_template,
    psi,
    scored,
    with_scores,
)

_REQUEST_TIME = "coalesce(requested_at, received_at)"

ANSWERS = f"""
    SELECT request_id, customer_id, model_version, if({COMPLETE}, 'scored', 'rejected') AS status, prediction, p_stay
    FROM {scored("score_requests")}"""

ANSWERS_AS_OF_ARRIVAL = f"""
    SELECT request_id, r.received_at, r.serving AS model_version,
        CASE WHEN r.serving IS NULL THEN 'no_model' WHEN margin IS NULL THEN 'rejected' ELSE 'scored' END AS status,
        prediction, p_stay
    FROM (SELECT *, {SERVING_VERSION} AS serving FROM {DISTINCT_REQUESTS}) r
    LEFT JOIN {SERVED_REQUESTS} USING (request_id)"""

_LAST_VALUE = "list_reverse(cells)[list_position(list_reverse(names), '@')]"
_FEATURE_VALUE = f"""CASE WHEN json_type({_LAST_VALUE}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    THEN TRY_CAST({_LAST_VALUE} AS DOUBLE) END AS x_@"""

PAYLOAD_ANSWERS = f"""
    WITH calls AS (
        SELECT DISTINCT call_id, if(json_valid(payload), payload, 'null')::JSON AS body FROM request_payloads),
    shaped AS (
        SELECT call_id, body -> '$.dataframe_records[*]' AS objects, body -> '$.dataframe_split.data[*]' AS arrays,
            body ->> '$.dataframe_split.columns[*]' AS listed
        FROM calls WHERE json_exists(body, '$.dataframe_records') <> json_exists(body, '$.dataframe_split')),
    records AS (
        SELECT call_id, record_no, json_keys(record) AS names, record -> '$.*' AS cells
        FROM shaped, unnest(objects) WITH ORDINALITY items(record, record_no)
        UNION ALL SELECT call_id, record_no, listed, record -> '$[*]'
        FROM shaped, unnest(arrays) WITH ORDINALITY items(record, record_no)),
    valid AS (
        FROM (SELECT *, {expand_template(_FEATURE_VALUE, FEATURES)} FROM records)
        QUALIFY bool_and(coalesce(len(names) = len(cells) AND {expand_template("isfinite(x_@)", FEATURES, " AND ")}, false))
            OVER (PARTITION BY call_id))
    SELECT call_id, coalesce(record_no, 0)::INTEGER AS record_no, if(margin IS NULL, 'rejected', 'scored') AS status,
        margin, prediction
    FROM calls LEFT JOIN {with_scores(f"valid, {LATEST_MODEL}")} USING (call_id)"""

FILE_LINE_COUNTS = f"""
    SELECT file_name, count(*) AS total_lines, count(*) FILTER (line_no = 1 OR line_text = '') AS skipped_lines,
        count(row_id) AS staged_rows, total_lines - skipped_lines - staged_rows AS quarantined_lines,
        count(*) FILTER ({USABLE}) AS usable_rows
    FROM export_lines LEFT JOIN ({STAGED_RECORDS}) ON line_id = row_id GROUP BY file_name"""

DAILY_REQUEST_DRIFT = f"""
    WITH served AS MATERIALIZED (SELECT {_REQUEST_TIME}::DATE AS g, p_stay FROM {scored(DISTINCT_REQUESTS, COMPLETE)}),
    days AS (SELECT g, count(*) AS requests FROM served GROUP BY g),
    baseline AS (SELECT g, p_stay FROM {scored("subscribers_current", COMPLETE)}, days)
    SELECT g AS request_date, requests, psi, drifted
    FROM days JOIN {psi("FROM baseline", "FROM served", range_of="NOT is_candidate")} USING (g)"""

HOURLY_PREDICTIONS = f"""
    SELECT date_trunc('hour', {_REQUEST_TIME}) AS hour_start, caller, count(*) AS requests,
        count(*) FILTER (NOT {COMPLETE}) AS rejected, count(*) FILTER (prediction = 'Yes') AS predicted_churners,
        avg(p_stay) AS mean_p_stay
    FROM {scored(DISTINCT_REQUESTS)} GROUP BY ALL"""

LATEST_RISKS = f"""
    SELECT customer_id, request_id, {_REQUEST_TIME} AS request_time, prediction, p_stay
    FROM {scored("score_requests", f"customer_id IS NOT NULL AND {COMPLETE}")}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY request_time DESC, request_id DESC) = 1"""

_LATEST_FEED_ROWS = """(FROM daily_feed WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, feed_date ORDER BY loaded_at DESC, row_id DESC) = 1)"""

DAILY_ACCURACY = f"""
    SELECT feed_date, count(*) AS row_count, count(*) FILTER (churn = 'Yes') AS churners,
        count(*) FILTER (prediction = 'Yes') AS predicted_churners, avg((prediction = churn)::INTEGER) AS accuracy
    FROM {scored(_LATEST_FEED_ROWS, USABLE)} GROUP BY feed_date"""
