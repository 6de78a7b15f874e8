"""DuckDB reference queries for the feature selection scores."""

from fitloom.jobs.datasets import HOUSE_FEATURES, PATIENT_FEATURES, WINE_MEASUREMENTS
from fitloom.jobs.shared_sql import cells_of, format_columns, all_finite, is_top_k

VARIANCES = f"""
SELECT feature, var_pop(x) FILTER (isfinite(x)) AS score, coalesce(score > 0, false) AS selected
FROM ({cells_of("house_sales", "row_id", HOUSE_FEATURES)}) GROUP BY feature"""

PRICE_CORRELATIONS = f"""
SELECT feature, score, coalesce(abs(score) > 0, false) AS above_threshold, {is_top_k(10)} AS in_top_k
FROM (SELECT feature, place, nullif(corr(x, price) FILTER (isfinite(x) AND isfinite(price)), 'NaN'::DOUBLE) AS score
      FROM ({cells_of("house_sales", "price", HOUSE_FEATURES)}) GROUP BY feature, place)"""

CHI_SQUARED_SCORES = f"""
WITH used AS (
    SELECT * FROM patients
    WHERE {all_finite([*PATIENT_FEATURES, "death_event"])} AND {format_columns("{c} >= 0", PATIENT_FEATURES, " AND ")}),
classes AS (
    SELECT feature, place, sum(x) AS observed, count(*) / sum(count(*)) OVER own * sum(sum(x)) OVER own AS expected
    FROM ({cells_of("used", "death_event", PATIENT_FEATURES)})
    GROUP BY feature, place, death_event WINDOW own AS (PARTITION BY feature))
SELECT feature, score, {is_top_k(10)} AS selected
FROM (SELECT feature, place, sum(pow(observed - expected, 2) / nullif(expected, 0)) AS score
      FROM classes GROUP BY ALL)"""


def anova_scores_sql(unpivoted_query: str) -> str:
    """Build a query for the ANOVA F ``score`` per ``feature`` and ``place``. The input needs a class ``label``."""
    return f"""
    SELECT feature, place,
           sum(pow(class_mean - mean, 2)) / nullif(count(DISTINCT label) - 1, 0)
           / nullif(sum(pow(x - class_mean, 2)) / nullif(count(*) - count(DISTINCT label), 0), 0) AS score
    FROM (SELECT *, avg(x) OVER (PARTITION BY feature) AS mean, avg(x) OVER (PARTITION BY feature, label) AS class_mean
          FROM ({unpivoted_query}))
    GROUP BY feature, place"""


ANOVA_SCORES = f"""
WITH used AS (SELECT * FROM wines WHERE {all_finite([*WINE_MEASUREMENTS, "quality"])})
SELECT feature, score, {is_top_k(10)} AS selected
FROM ({anova_scores_sql(cells_of("used", "quality AS label", WINE_MEASUREMENTS))})"""
