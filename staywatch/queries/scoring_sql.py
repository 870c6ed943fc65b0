"""Reference DuckDB SQL for the queries in :mod:`staywatch.queries.scoring`."""

from staywatch.queries.shared_sql import (
    COMPLETE,
    FEATURES,
    LABELLED,
    USABLE,
    last_per_customer,
    scored,
    union_all_sql,
)

_PREVIOUS_MODEL = (
    "(SELECT * FROM model_versions ORDER BY model_version DESC LIMIT 1 OFFSET 1)"
)
_ACTIVE_CUSTOMERS = scored(
    last_per_customer("subscribers_candidate"),
    f"{COMPLETE} AND churn IS DISTINCT FROM 'Yes'",
)

CANDIDATE_SCORES = f"""
    SELECT row_id, customer_id, model_version, margin, prediction, p_stay FROM {scored("subscribers_candidate")}"""

RISK_RANKING = f"""
    SELECT row_id, customer_id, p_stay, row_number() OVER (ORDER BY p_stay, row_id) AS risk_rank
    FROM {scored("subscribers_current", COMPLETE)}"""

FLIPPED_PREDICTIONS = f"""
    SELECT row_id, a.customer_id, a.model_version AS old_version, b.model_version AS new_version,
        a.prediction AS old_prediction, b.prediction AS new_prediction, a.p_stay AS old_p_stay, b.p_stay AS new_p_stay
    FROM {scored("subscribers_candidate", models=_PREVIOUS_MODEL)} a
    JOIN {scored("subscribers_candidate")} b USING (row_id) WHERE a.prediction <> b.prediction"""

DECILE_GAINS = f"""
    WITH placed AS (
        SELECT *, 10 * (row_number() OVER (ORDER BY margin DESC, row_id) - 1) // count(*) OVER () + 1 AS decile
        FROM {scored("subscribers_candidate", USABLE)}),
    deciles AS (
        SELECT decile::INTEGER AS decile, count(*) AS row_count, count(*) FILTER (churn = 'Yes') AS churners,
            min(margin) AS min_margin FROM placed GROUP BY ALL)
    SELECT *, sum(churners) OVER (ORDER BY decile) / nullif(sum(churners) OVER (), 0) AS cumulative_recall,
        churners / row_count / nullif(sum(churners) OVER () / sum(row_count) OVER (), 0) AS lift
    FROM deciles"""

CALL_LISTS = f"""
    SELECT market, (row_number() OVER (PARTITION BY market ORDER BY margin DESC, customer_id))::INTEGER AS risk_rank,
        customer_id, margin, p_stay
    FROM {_ACTIVE_CUSTOMERS} QUALIFY risk_rank <= 100"""

REVENUE_AT_RISK = f"""
    SELECT CASE grouping(market, contract) WHEN 0 THEN 'contract' WHEN 1 THEN 'market' ELSE 'total' END AS grain,
        market, contract, count(*) AS customers, sum(1 - p_stay) AS expected_churners,
        sum(monthly_charges) AS monthly_revenue, sum(monthly_charges * (1 - p_stay)) AS expected_loss
    FROM {_ACTIVE_CUSTOMERS} GROUP BY ROLLUP (market, contract) HAVING count(*) > 0"""

_CONTRIBUTION = """SELECT row_id, prediction, # AS place, '@' AS feature, w_@ * (x_@ - avg(x_@) OVER ()) AS contribution
    FROM complete"""

CHURN_REASONS = f"""
    WITH complete AS {scored("subscribers_candidate", COMPLETE)}
    SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY contribution DESC, place))::INTEGER AS reason_no,
        feature, contribution
    FROM ({union_all_sql(_CONTRIBUTION, FEATURES)}) WHERE prediction = 'Yes' QUALIFY reason_no <= 3"""

SURVIVAL_CURVES = f"""
    SELECT *, product(1 - leavers / at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS survival
    FROM (SELECT contract, tenure, (sum(count(*)) OVER (PARTITION BY contract ORDER BY tenure DESC))::BIGINT AS at_risk,
            count(*) FILTER (churn = 'Yes') AS leavers
        FROM {last_per_customer("subscribers_current")} WHERE {LABELLED} AND tenure >= 0 GROUP BY contract, tenure)"""
