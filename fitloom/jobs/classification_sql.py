"""DuckDB SQL equivalents of the closed-form classifiers."""

from fitloom.jobs.datasets import (
    FLOWER_MEASUREMENTS,
    PATIENT_FEATURES,
    WINE_MEASUREMENTS,
)
from fitloom.jobs.selection_sql import anova_scores_sql
from fitloom.jobs.shared_sql import (
    NAIVE_BAYES_CTE,
    cells_of,
    format_columns,
    all_finite,
    is_top_k,
    present,
    in_train_split,
)

DEATH_REPORT = f"""
WITH different AS (
    SELECT min(row_id) AS row_id, death_event AS label, {", ".join(f"{present(c)} AS {c}" for c in PATIENT_FEATURES)}
    FROM patients WHERE death_event IN (0, 1) GROUP BY ALL),
used AS (SELECT *, {in_train_split(0.8)} AS trains FROM different),
complete AS (
    SELECT * REPLACE (coalesce(x, median(x) FILTER (trains) OVER (PARTITION BY feature)) AS x)
    FROM ({cells_of("used", "0 AS model, row_id, label, trains", PATIENT_FEATURES)})),
cells AS (
    SELECT * REPLACE ((x - avg(x) FILTER (trains) OVER own)
                      / coalesce(nullif(stddev_pop(x) FILTER (trains) OVER own, 0), 1) AS x)
    FROM complete WINDOW own AS (PARTITION BY feature)),
kept AS (SELECT * FROM ({anova_scores_sql("SELECT * FROM cells WHERE trains")}) QUALIFY {is_top_k(10)}),
fitted AS (SELECT * FROM cells SEMI JOIN kept USING (feature) WHERE trains),
asked AS (SELECT * FROM cells SEMI JOIN kept USING (feature) WHERE NOT trains),
{NAIVE_BAYES_CTE},
counts AS (
    SELECT count(*) AS n_test,
           count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp
    FROM posteriors JOIN used USING (row_id))
SELECT (SELECT list(feature ORDER BY place) FROM kept) AS features,
       (SELECT count(*) FROM used WHERE trains) AS n_train, *,
       (tp + tn) / greatest(n_test, 1) AS accuracy, tp / greatest(tp + fp, 1) AS precision_score,
       tp / greatest(tp + fn, 1) AS recall_score, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
FROM counts"""

QUALITY_POSTERIORS = f"""
WITH used AS (SELECT *, {in_train_split(0.8)} AS trains FROM wines WHERE {all_finite([*WINE_MEASUREMENTS, "quality"])}),
cells AS ({cells_of("used", "0 AS model, row_id, quality AS label, trains", WINE_MEASUREMENTS)}),
fitted AS (SELECT * FROM cells WHERE trains),
asked AS (SELECT * FROM cells WHERE NOT trains),
{NAIVE_BAYES_CTE}
SELECT row_id, quality AS actual, prediction, probability FROM posteriors JOIN used USING (row_id)"""

NEIGHBOUR_VOTES = f"""
WITH used AS (SELECT *, {in_train_split(0.8)} AS trains FROM flowers WHERE {all_finite([*FLOWER_MEASUREMENTS, "species"])}),
nearest AS (
    SELECT a.row_id, a.species AS actual, b.species AS prediction FROM used a, used b WHERE b.trains AND NOT a.trains
    QUALIFY row_number() OVER (
        PARTITION BY a.row_id
        ORDER BY round(sqrt({format_columns("pow(a.{c} - b.{c}, 2)", FLOWER_MEASUREMENTS, " + ")}), 9), b.row_id) <= 10),
winners AS (
    SELECT row_id, actual, prediction, count(*) / sum(count(*)) OVER (PARTITION BY row_id) AS probability
    FROM nearest GROUP BY row_id, actual, prediction
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY count(*) DESC, prediction) = 1)
SELECT winners.*, word AS species_name
FROM winners LEFT JOIN word_lists ON list_name = 'species' AND code = prediction"""
