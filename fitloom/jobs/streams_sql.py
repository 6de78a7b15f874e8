"""DuckDB batch queries for the expected final output of the streaming jobs."""

from fitloom.jobs.datasets import FLOWER_MEASUREMENTS
from fitloom.jobs.shared_sql import (
    CASE_LOG_LOSS,
    CLASSIFIED_CASES_CTE,
    NAIVE_BAYES_CTE,
    cells_of,
)

SPECIES_POSTERIORS = f"""
WITH asked AS (
    SELECT * REPLACE (
        if(isfinite(x), x, avg(x) FILTER (isfinite(x) AND label IS NOT NULL) OVER (PARTITION BY feature)) AS x)
    FROM ({cells_of("flowers", "0 AS model, row_id, species AS label", FLOWER_MEASUREMENTS)})),
fitted AS (SELECT * FROM asked WHERE label IS NOT NULL),
{NAIVE_BAYES_CTE}
SELECT * FROM posteriors"""

RUN_ACCURACIES = f"""
WITH {CLASSIFIED_CASES_CTE}
SELECT run_id, count(*) AS n_rows, count(*) FILTER (actual = prediction) AS n_correct, n_correct / n_rows AS accuracy,
       if(count(DISTINCT actual) > 1, avg({CASE_LOG_LOSS}), NULL) AS log_loss
FROM cases GROUP BY run_id"""
