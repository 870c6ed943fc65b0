"""DuckDB SQL equivalents of the queries in :mod:`staywatch.queries.evaluation`."""

from staywatch.queries.preparation_sql import PERTURBED_RECORDS
from staywatch.queries.shared_sql import (
    ALL_MODELS,
    FEATURES,
    LABELLED,
    SERVED_REQUESTS,
    TEXT_FEATURES,
    USABLE,
    auc,
    expand_template,
    scored,
    union_all_sql,
    with_split,
)

_TRAINING = scored(with_split("subscribers_current"), f"split = 'train' AND {USABLE}")
_CANDIDATE = scored("subscribers_candidate", USABLE)
_CANDIDATE_BY_VERSION = scored("subscribers_candidate", USABLE, ALL_MODELS)

TRAINING_METRICS = f"""
    WITH training AS {_TRAINING},
    classes AS (
        SELECT count(*) FILTER (churn = class) AS truly, count(*) FILTER (prediction = class) AS called,
            count(*) FILTER (churn = class AND prediction = class) AS hits
        FROM training, (VALUES ('Yes'), ('No')) names(class) GROUP BY class)
    SELECT count(*) AS row_count, avg((prediction = churn)::INTEGER) AS accuracy,
        (SELECT sum(truly * hits / greatest(called, 1)) / sum(truly) FROM classes) AS weighted_precision,
        (SELECT sum(truly * hits / greatest(truly, 1)) / sum(truly) FROM classes) AS weighted_recall,
        (SELECT sum(truly * 2 * hits / greatest(called + truly, 1)) / sum(truly) FROM classes) AS weighted_f1,
        avg(-ln(least(greatest(if(churn = 'No', p_stay, 1 - p_stay), pow(2, -52)), 1 - pow(2, -52)))) AS log_loss,
        (SELECT roc_auc FROM {auc("training", "model_version")}) AS roc_auc
    FROM training"""

CONFUSION_MATRIX = f"""
    SELECT churn, prediction, count(row_id) AS row_count,
        row_count / nullif(sum(row_count) OVER (PARTITION BY churn), 0) AS label_share
    FROM (VALUES ('Yes', 'Yes'), ('Yes', 'No'), ('No', 'Yes'), ('No', 'No')) cells(churn, prediction)
    LEFT JOIN {_TRAINING} USING (churn, prediction) GROUP BY churn, prediction"""

CURVE_POINTS = f"""
    WITH points AS (
        SELECT DISTINCT dense_rank() OVER falling AS point_no, margin AS threshold,
            (sum((churn = 'Yes')::INTEGER) OVER falling)::BIGINT AS true_positives,
            (sum((churn = 'No')::INTEGER) OVER falling)::BIGINT AS false_positives
        FROM {_TRAINING} WINDOW falling AS (ORDER BY margin DESC))
    SELECT *, true_positives / nullif(max(true_positives) OVER (), 0) AS true_positive_rate,
        false_positives / nullif(max(false_positives) OVER (), 0) AS false_positive_rate,
        true_positives / (true_positives + false_positives) AS yes_precision
    FROM points"""

LOGGED_METRICS = f"""
    SELECT * FROM (
        SELECT model_version, v.run_id,
            (count(*) FILTER (split = 'train'))::DOUBLE AS training_rows,
            (count(*) FILTER (split = 'test'))::DOUBLE AS test_rows,
            avg((prediction = churn)::INTEGER) FILTER (split = 'train') AS training_accuracy,
            avg((prediction = churn)::INTEGER) FILTER (split = 'test') AS test_accuracy
        FROM model_versions v
        LEFT JOIN {scored(with_split("subscribers_current"), USABLE, ALL_MODELS)} USING (model_version) GROUP BY ALL)
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (training_rows, test_rows, training_accuracy, test_accuracy))"""

CURVE_SUMMARIES = f"""
    WITH training AS {scored(with_split("subscribers_current"), f"split = 'train' AND {USABLE}", ALL_MODELS)},
    ranked AS (
        SELECT *, avg((churn = 'Yes')::INTEGER) OVER (PARTITION BY model_version ORDER BY margin DESC) AS yes_precision
        FROM training)
    SELECT model_version, v.run_id,
        count(*) FILTER (churn = 'Yes' AND prediction = 'Yes') AS true_positives,
        count(*) FILTER (churn = 'No' AND prediction = 'Yes') AS false_positives,
        count(*) FILTER (churn = 'Yes' AND prediction = 'No') AS false_negatives,
        count(*) FILTER (churn = 'No' AND prediction = 'No') AS true_negatives,
        count(DISTINCT margin) AS curve_points, any_value(roc_auc) AS roc_auc,
        avg(yes_precision) FILTER (churn = 'Yes') AS average_precision
    FROM model_versions v LEFT JOIN ranked USING (model_version)
    LEFT JOIN {auc("training", "model_version")} USING (model_version) GROUP BY ALL"""

VERSION_RANKING = f"""
    WITH judged AS {_CANDIDATE_BY_VERSION},
    counts AS (
        SELECT model_version, v.run_id, count(row_id) AS row_count, count(*) FILTER (prediction = churn) AS correct_rows
        FROM model_versions v LEFT JOIN judged USING (model_version) GROUP BY ALL)
    SELECT counts.*, correct_rows / nullif(counts.row_count, 0) AS accuracy, roc_auc,
        (row_number() OVER (ORDER BY correct_rows DESC, model_version DESC))::INTEGER AS accuracy_rank
    FROM counts LEFT JOIN {auc("judged", "model_version")} USING (model_version)"""

VERSIONS_AGAINST_LATEST = f"""
    SELECT a.model_version, count(*) AS row_count,
        count(*) FILTER (a.prediction = a.churn AND b.prediction <> a.churn) AS wins,
        count(*) FILTER (a.prediction <> a.churn AND b.prediction = a.churn) AS losses,
        (wins - losses) / row_count AS accuracy_gain, (wins - losses) / nullif(sqrt(wins + losses), 0) AS z_score,
        CASE WHEN z_score > 2.576 THEN 'better' WHEN z_score < -2.576 THEN 'worse' ELSE 'alike' END AS outcome
    FROM {_CANDIDATE_BY_VERSION} a JOIN {_CANDIDATE} b USING (row_id)
    WHERE a.model_version < b.model_version GROUP BY a.model_version"""

SPLIT_LEAKAGE = f"""
    SELECT coalesce(customer_id IN (SELECT customer_id FROM {_TRAINING}), false) AS seen_in_training,
        count(DISTINCT customer_id) AS customers, count(*) AS test_rows, avg((prediction = churn)::INTEGER) AS accuracy
    FROM {scored(with_split("subscribers_current"), f"split = 'test' AND {USABLE}")} GROUP BY 1"""

_SEGMENTS = """
    SELECT '@' AS feature, @ AS category, count(*) AS row_count, count(*) FILTER (churn = 'Yes') AS churners,
        count(*) FILTER (prediction = 'Yes') AS predicted_churners, avg((prediction = churn)::INTEGER) AS accuracy,
        avg((prediction = 'Yes')::INTEGER) FILTER (churn = 'Yes') AS churn_recall
    FROM judged GROUP BY @"""

SEGMENT_ACCURACY = (
    f"WITH judged AS {_CANDIDATE} {union_all_sql(_SEGMENTS, TEXT_FEATURES)}"
)

SERVED_ACCURACY = f"""
    WITH labels AS (
        SELECT customer_id, feed_date, churn FROM daily_feed WHERE {LABELLED}
        QUALIFY row_number() OVER (PARTITION BY customer_id, feed_date ORDER BY loaded_at DESC, row_id DESC) = 1)
    SELECT model_version, count(*) AS requests, count(churn) AS matched,
        count(*) FILTER (prediction = churn) AS correct, correct / nullif(count(churn), 0) AS accuracy
    FROM {SERVED_REQUESTS} r
    ASOF LEFT JOIN labels ON r.customer_id = labels.customer_id AND r.received_at::DATE < labels.feed_date
    GROUP BY model_version"""

CALIBRATION_BANDS = f"""
    SELECT band_no::INTEGER AS band_no, count(p_stay) AS row_count, avg(p_stay) AS mean_p_stay,
        avg((churn = 'No')::INTEGER) AS stay_rate, avg(pow(p_stay - (churn = 'No')::INTEGER, 2)) AS brier_score
    FROM range(1, 11) bands(band_no)
    LEFT JOIN {_CANDIDATE} ON (p_stay > (band_no - 1) / 10 OR band_no = 1) AND p_stay <= band_no / 10 GROUP BY ALL"""

BEST_THRESHOLDS = f"""
    WITH thresholds AS (
        SELECT DISTINCT model_version, margin AS threshold, count(*) OVER falling AS flagged_rows,
            (sum((churn = 'Yes')::INTEGER) OVER falling)::BIGINT AS true_positives,
            count(*) FILTER (churn = 'Yes') OVER whole AS churners,
            count(*) FILTER (margin > 0) OVER whole AS default_flagged,
            count(*) FILTER (margin > 0 AND churn = 'Yes') OVER whole AS default_caught
        FROM {_CANDIDATE_BY_VERSION}
        WINDOW whole AS (PARTITION BY model_version), falling AS (PARTITION BY model_version ORDER BY margin DESC))
    SELECT model_version, threshold, flagged_rows, true_positives, 2 * true_positives / (flagged_rows + churners) AS f1,
        2 * default_caught / (default_flagged + churners) AS default_f1
    FROM thresholds WHERE churners > 0
    QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold DESC) = 1"""

_PERTURBED_FEATURES = [name for name in FEATURES if name != "support_calls"]


def _perturbation_flips_sql(name: str, columns: list[str]) -> str:
    perturbed_sql = f"(SELECT a.* REPLACE ({expand_template('b.@ AS @', columns)}) FROM subscribers_initial a JOIN copy b USING (row_id))"
    return f"""
        SELECT '{name}' AS feature, count(*) AS row_count,
            count(*) FILTER (a.prediction <> b.prediction) AS flipped_rows,
            avg((a.prediction = a.churn)::INTEGER) AS accuracy_before,
            avg((b.prediction = a.churn)::INTEGER) AS accuracy_after
        FROM original a JOIN {scored(perturbed_sql)} b USING (row_id)"""


FLIPS_UNDER_PERTURBATION = f"""
    WITH copy AS MATERIALIZED ({PERTURBED_RECORDS}),
    original AS MATERIALIZED (SELECT row_id, churn, prediction FROM {scored("subscribers_initial", USABLE)})
    {" UNION ALL ".join([*(_perturbation_flips_sql(name, [name]) for name in _PERTURBED_FEATURES), _perturbation_flips_sql("all", _PERTURBED_FEATURES)])}"""
