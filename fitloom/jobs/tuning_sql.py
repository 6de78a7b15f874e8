"""DuckDB reference query for naive Bayes cross-validation."""

from fitloom.jobs.shared_sql import (
    NAIVE_BAYES_CTE,
    SUBSCRIBER_NUMERIC_COLUMNS,
    cells_of,
    present,
    in_train_split,
)

FOLD_ACCURACIES = f"""
WITH used AS (
    SELECT row_id, (churn = 'Yes')::INT AS label, (gender IS NOT DISTINCT FROM 'Female')::INT AS female,
           {", ".join(f"coalesce({present(c)}, avg({present(c)}) OVER ()) AS {c}" for c in SUBSCRIBER_NUMERIC_COLUMNS)}
    FROM subscribers WHERE churn IN ('Yes', 'No')),
dealt AS (SELECT *, ((row_number() OVER (PARTITION BY label ORDER BY row_id) - 1) % 5)::INT AS fold
          FROM used WHERE {in_train_split(0.7)}),
cells AS ({cells_of("dealt", "row_id, label, fold", ["female", *SUBSCRIBER_NUMERIC_COLUMNS])}),
fitted AS (SELECT * FROM (SELECT *, unnest(range(5)) AS model FROM cells) WHERE model != fold),
asked AS (SELECT *, fold AS model FROM cells),
{NAIVE_BAYES_CTE}
SELECT fold, count(*) AS n_rows, count(*) FILTER (label = prediction) AS n_correct, n_correct / n_rows AS accuracy
FROM posteriors JOIN dealt USING (row_id) GROUP BY fold"""
