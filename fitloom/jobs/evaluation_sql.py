"""DuckDB SQL equivalents of the evaluation jobs."""

from fitloom.jobs.shared_sql import CASE_LOG_LOSS, CLASSIFIED_CASES_CTE, format_columns

_CLASSES_CTE = f"""{CLASSIFIED_CASES_CTE},
classes AS (SELECT run_id, actual AS label FROM cases UNION SELECT run_id, prediction FROM cases)"""

_CLASS_SCORES_CTE = f"""{_CLASSES_CTE},
counts AS (
    SELECT run_id, label,
           count(*) FILTER (actual = label AND prediction = label) AS tp,
           count(*) FILTER (actual != label AND prediction = label) AS fp,
           count(*) FILTER (actual = label AND prediction != label) AS fn,
           count(*) FILTER (actual != label AND prediction != label) AS tn
    FROM classes JOIN cases USING (run_id) GROUP BY run_id, label),
scores AS (
    SELECT *, tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score, tn / greatest(tn + fp, 1) AS specificity,
           (recall_score + specificity) / 2 AS balanced_accuracy, tp + fn AS support
    FROM counts)"""

_BINARY_OR_MACRO_AVERAGE = (
    "if(list(label ORDER BY label) = [0, 1], arg_max(s.{c}, label), avg(s.{c}))"
)
_METRICS = (
    "precision_score",
    "recall_score",
    "f1_score",
    "specificity",
    "balanced_accuracy",
)

PREDICTED_CLASSES = """
SELECT score_id, run_id, actual_class AS actual, first(place ORDER BY p DESC, place) AS prediction
FROM (SELECT *, unnest(probabilities) AS p, unnest(range(len(probabilities))) AS place FROM holdout_scores)
GROUP BY score_id, run_id, actual_class HAVING count(*) = count(*) FILTER (isfinite(p))"""

CONFUSION_COUNTS = f"""
WITH {_CLASSES_CTE}
SELECT a.run_id, a.label AS actual_class, p.label AS predicted_class, count(score_id) AS n_rows
FROM classes a JOIN classes p USING (run_id)
LEFT JOIN cases ON cases.run_id = a.run_id AND actual = a.label AND prediction = p.label
GROUP BY ALL"""

LABEL_METRICS = f"""
WITH {_CLASS_SCORES_CTE}
SELECT run_id, sum(support)::BIGINT AS n_rows, sum(tp) / sum(support) AS accuracy,
       {format_columns(_BINARY_OR_MACRO_AVERAGE + " AS {c}", _METRICS[:3])},
       2 * sum(tp) / sum(2 * tp + fp + fn) AS f1_micro, avg(s.f1_score) AS f1_macro,
       sum(s.f1_score * support) / sum(support) AS f1_weighted,
       sum(tp) / sum(tp + fn) AS recall_micro, avg(s.recall_score) AS recall_macro,
       sum(s.recall_score * support) / sum(support) AS recall_weighted
FROM scores s WHERE support > 0 GROUP BY run_id"""

CLASS_REPORT = f"""
WITH {_CLASS_SCORES_CTE}
SELECT run_id, label::VARCHAR AS class_label, {format_columns("{c}", _METRICS)}, support FROM scores
UNION ALL SELECT run_id, 'macro avg', {format_columns("avg({c})", _METRICS)}, sum(support)::BIGINT FROM scores GROUP BY run_id
UNION ALL SELECT run_id, 'weighted avg', {format_columns("sum({c} * support) / sum(support)", _METRICS)}, sum(support)::BIGINT
FROM scores GROUP BY run_id"""

PROBABILITY_METRICS = f"""
WITH {CLASSIFIED_CASES_CTE},
against_rest AS (
    SELECT run_id, label, actual = label AS positive, coalesce(probabilities[label + 1], 0) AS score
    FROM cases JOIN (SELECT DISTINCT run_id, actual AS label FROM cases) USING (run_id)),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank, avg(positive::INT) OVER falling AS precision
    FROM against_rest
    WINDOW rising AS (PARTITION BY run_id, label ORDER BY score),
           falling AS (PARTITION BY run_id, label ORDER BY score DESC)),
areas AS (
    SELECT run_id, label, avg(precision) FILTER (positive) AS average_precision,
           (avg(mid_rank) FILTER (positive) - (count(*) FILTER (positive) + 1) / 2)
           / count(*) FILTER (NOT positive) AS roc_auc
    FROM ranked GROUP BY run_id, label),
curves AS (
    SELECT run_id, {format_columns(_BINARY_OR_MACRO_AVERAGE + " AS {c}", ["roc_auc", "average_precision"])}
    FROM areas s GROUP BY run_id HAVING count(*) > 1),
losses AS (
    SELECT run_id, count(*) AS n_rows, if(count(DISTINCT actual) > 1, avg({CASE_LOG_LOSS}), NULL) AS log_loss
    FROM cases GROUP BY run_id)
SELECT * FROM losses LEFT JOIN curves USING (run_id)"""

REGRESSION_METRICS = """
WITH cases AS (
    SELECT DISTINCT score_id, run_id, actual_value AS y, estimate, actual_value - estimate AS e
    FROM holdout_scores WHERE isfinite(actual_value) AND isfinite(estimate)),
logged AS (SELECT *, CASE WHEN least(y, estimate) > -1 THEN pow(ln(1 + y) - ln(1 + estimate), 2) END AS square
           FROM cases)
SELECT run_id, count(*) AS n_rows, avg(e * e) AS mse, sqrt(mse) AS rmse, avg(abs(e)) AS mae, avg(e) AS mean_error,
       median(abs(e)) AS median_absolute_error,
       CASE WHEN min(y) < max(y) THEN 1 - mse / var_pop(y) END AS r2,
       CASE WHEN min(y) < max(y) THEN 1 - var_pop(e) / var_pop(y) END AS explained_variance,
       CASE WHEN bool_and(y != 0) THEN 100 * avg(abs(e / nullif(y, 0))) END AS mape,
       CASE WHEN count(square) = count(*) THEN avg(square) END AS msle, sqrt(msle) AS rmsle,
       ln(nullif(rmse, 0)) AS log_rmse
FROM logged GROUP BY run_id"""
