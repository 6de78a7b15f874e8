"""DuckDB reference queries for the scoring jobs."""

from fitloom.jobs.regression_sql import mean_filled_sales, with_residual
from fitloom.jobs.scoring import VALUATION_FEATURES

AGE_SCORES = """
SELECT row_id, CASE WHEN isfinite(age) THEN 1 / (1 + exp(1.53 - 0.042 * age)) END AS probability,
       (probability > 0.5)::INT AS prediction
FROM patients"""

_ALL_SALES = mean_filled_sales(
    VALUATION_FEATURES, "true", "coalesce(isfinite(price), false)"
)

VALUATIONS = f"""
SELECT row_id, price - residual AS prediction
FROM ({with_residual(f"SELECT * REPLACE (if(trains, price, 0) AS price) FROM ({_ALL_SALES})", VALUATION_FEATURES)})"""
