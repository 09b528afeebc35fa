"""SQL equivalents of the exact-result queries in :mod:`roomtide.plans.submissions`."""

from roomtide.plans.shared_sql import (
    CONFUSION_METRICS,
    FIRST_HORIZON_HOUR,
    HORIZON_SERIES,
    FORECAST_ACTUALS_CTE,
    rank_sum_auc_sql,
)

VALIDATE_FORECAST_RUNS = f"""
WITH totals AS (
    SELECT run_id, predictor, cutoff, count(*) AS total_rows, count(DISTINCT device) AS devices,
           count(*) FILTER (device IS NULL OR time IS NULL OR NOT list_contains({HORIZON_SERIES}, time)) AS stray_rows,
           count(*) FILTER (activation_predicted IS NULL OR activation_predicted NOT IN (0, 1)) AS bad_values
    FROM submitted_forecasts GROUP BY 1, 2, 3
),
expected AS (
    SELECT *, unnest({HORIZON_SERIES}) AS time
    FROM (SELECT DISTINCT run_id, predictor, cutoff, device FROM submitted_forecasts WHERE device IS NOT NULL)
),
found AS (
    SELECT run_id, predictor, cutoff, device, time, count(f.run_id) AS copies,
           bool_or(activation_predicted = 0) AND bool_or(activation_predicted = 1) AS disagrees
    FROM expected LEFT JOIN submitted_forecasts f USING (run_id, predictor, cutoff, device, time) GROUP BY 1, 2, 3, 4, 5
)
SELECT totals.*, count(*) FILTER (copies = 0) AS missing_keys, count(*) FILTER (copies > 1) AS repeated_keys,
       count(*) FILTER (disagrees) AS conflicting_keys,
       stray_rows + bad_values + missing_keys + repeated_keys + conflicting_keys = 0 AS is_valid
FROM totals LEFT JOIN found USING (run_id, predictor, cutoff) GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

EXPORT_FORECAST_CSV = f"""
WITH {FORECAST_ACTUALS_CTE},
merged AS (
    SELECT run_id, time, device, max(predicted) AS predicted,
           CASE WHEN device = '' OR regexp_matches(device, '[,"\\r\\n]')
                THEN '"' || replace(device, '"', '""') || '"' ELSE device END AS field
    FROM predictions GROUP BY 1, 2, 3
)
SELECT run_id, 1 + row_number() OVER (PARTITION BY run_id ORDER BY time, device) AS line_no,
       concat_ws(',', strftime(time, '%Y-%m-%d %H:%M:%S'), field, predicted) AS line_text
FROM merged
UNION ALL SELECT DISTINCT run_id, 1, 'time,device,activation_predicted' FROM merged
"""

UPSERT_LATEST_FORECASTS = f"""
WITH {FORECAST_ACTUALS_CTE}
SELECT predictor, device, time, cutoff, run_id, activation_predicted FROM predictions
QUALIFY row_number() OVER (PARTITION BY predictor, device, time ORDER BY cutoff DESC, run_id DESC, predicted DESC) = 1
"""

SCORE_FORECASTS = f"""
WITH {FORECAST_ACTUALS_CTE} SELECT run_id, predictor, count(*) - count(predicted) AS skipped, {CONFUSION_METRICS} FROM judged GROUP BY 1, 2
"""

ACCURACY_BY_LEAD_HOUR = f"""
WITH {FORECAST_ACTUALS_CTE}
SELECT predictor, (1 + date_diff('hour', {FIRST_HORIZON_HOUR}, time))::INT AS lead_hour, {CONFUSION_METRICS}
FROM predictions WHERE lead_hour BETWEEN 1 AND 24 GROUP BY 1, 2
"""

HARDEST_DEVICES = f"""
WITH {FORECAST_ACTUALS_CTE},
per_device AS (SELECT predictor, device, count(*) AS forecasts, {CONFUSION_METRICS} FROM predictions GROUP BY 1, 2)
SELECT predictor, (row_number() OVER (PARTITION BY predictor ORDER BY accuracy, forecasts DESC, device))::INT AS place,
       device, room_id, forecasts, false_neg AS missed, false_pos AS false_alarms, accuracy
FROM per_device LEFT JOIN device_rooms USING (device) WHERE forecasts >= 24 QUALIFY place <= 10
"""

COMPARE_PREDICTORS = f"""
WITH {FORECAST_ACTUALS_CTE},
cases AS (
    SELECT predictor, cutoff, device, time, predicted = actual AS correct FROM predictions
    QUALIFY row_number() OVER (PARTITION BY predictor, cutoff, device, time ORDER BY run_id DESC, predicted DESC) = 1
)
SELECT a.predictor AS predictor_a, b.predictor AS predictor_b,
       count(*) FILTER (a.correct AND b.correct) AS both_right,
       count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
       count(*) FILTER (NOT a.correct AND b.correct) AS only_b_right,
       count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong,
       pow(only_a_right - only_b_right, 2) / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM cases a JOIN cases b USING (cutoff, device, time) WHERE a.predictor < b.predictor GROUP BY 1, 2
"""

CALIBRATION_TABLE = f"""
WITH {FORECAST_ACTUALS_CTE}
SELECT predictor, least(floor(score * 10), 9)::INT AS score_bin, count(*) AS forecasts, avg(score) AS mean_score,
       avg(actual) AS occupied_share, avg(pow(score - actual, 2)) AS brier
FROM scored GROUP BY 1, 2
"""

_ROC_POINTS_CTE = f"""{FORECAST_ACTUALS_CTE},
points AS (
    SELECT DISTINCT predictor, dense_rank() OVER falling AS point_no, score AS threshold,
           (sum(actual) OVER falling)::BIGINT AS true_pos, (sum(1 - actual) OVER falling)::BIGINT AS false_pos,
           (sum(actual) OVER whole)::BIGINT AS positives, (sum(1 - actual) OVER whole)::BIGINT AS negatives,
           avg(((score >= 0.5)::INT = actual)::INT) OVER whole AS accuracy_at_half
    FROM scored WINDOW whole AS (PARTITION BY predictor), falling AS (PARTITION BY predictor ORDER BY score DESC)
)"""

ROC_CURVE = f"""
WITH {_ROC_POINTS_CTE}
SELECT predictor, point_no, threshold, true_pos, false_pos,
       true_pos / nullif(positives, 0) AS tpr, false_pos / nullif(negatives, 0) AS fpr
FROM (SELECT * FROM points UNION ALL SELECT DISTINCT predictor, 0, NULL, 0, 0, positives, negatives, NULL FROM points)
"""

ROC_AUC = f"""
WITH {FORECAST_ACTUALS_CTE}, areas AS ({rank_sum_auc_sql("scored", "predictor", "score", "actual")})
SELECT predictor, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc
FROM (SELECT DISTINCT predictor FROM submitted_forecasts) LEFT JOIN areas USING (predictor)
"""

BEST_THRESHOLDS = f"""
WITH {_ROC_POINTS_CTE}
SELECT predictor, threshold, true_pos, false_pos, negatives - false_pos AS true_neg, positives - true_pos AS false_neg,
       (true_pos + true_neg) / (positives + negatives) AS accuracy, accuracy_at_half
FROM points QUALIFY row_number() OVER (PARTITION BY predictor ORDER BY true_pos - false_pos DESC, threshold DESC) = 1
"""
