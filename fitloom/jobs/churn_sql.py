"""DuckDB SQL equivalents of the subscriber preprocessing jobs."""

from fitloom.jobs.churn import STAGED_COLUMNS
from fitloom.jobs.cleaning_sql import FLAG_CODES
from fitloom.jobs.datasets import SUBSCRIBER_CATEGORIES
from fitloom.jobs.encoding_sql import INDICATOR_LISTS
from fitloom.jobs.shared_sql import (
    PLACEHOLDERS,
    SUBSCRIBER_COLUMNS,
    format_columns,
    impute_sql,
    all_finite,
    is_text,
    parse_number_sql,
)

_ENCODED = ", ".join(
    f"(dense_rank() OVER (ORDER BY {c}) - 1)::DOUBLE AS {c}" if is_text(c) else c
    for c in STAGED_COLUMNS
)
_STANDARDISED = (
    "coalesce(({c} - avg({c}) OVER ()) / nullif(stddev_pop({c}) OVER (), 0), 0) AS {c}"
)

STAGED_SUBSCRIBERS = f"""
WITH different AS (
    SELECT min(row_id) AS row_id, {format_columns("{c}", SUBSCRIBER_COLUMNS)}
    FROM ({impute_sql("subscribers", SUBSCRIBER_COLUMNS, "avg")}) GROUP BY ALL),
usual AS (
    SELECT * FROM (SELECT row_id, {_ENCODED} FROM different)
    QUALIFY {format_columns("abs({c} - avg({c}) OVER ()) <= 3 * stddev_pop({c}) OVER ()", STAGED_COLUMNS, " AND ")})
SELECT row_id, {format_columns(_STANDARDISED, STAGED_COLUMNS[:-1])}, churn FROM usual"""

_NUMBERS = [
    c
    for c in SUBSCRIBER_COLUMNS
    if c not in ("customer_id", "churn", *SUBSCRIBER_CATEGORIES)
]
_MIN_MAX_SCALED = "coalesce(({c} - min({c}) OVER ()) / nullif(max({c}) OVER () - min({c}) OVER (), 0), 0) AS {c}"

CHURN_FEATURES = f"""
WITH usable AS (
    SELECT *
    FROM (SELECT * REPLACE ({FLAG_CODES}, tenure::DOUBLE AS tenure, {parse_number_sql("total_charges")} AS total_charges)
          FROM subscribers)
    WHERE {all_finite([*_NUMBERS, "churn"])} AND {format_columns("{c} NOT IN " + PLACEHOLDERS, SUBSCRIBER_CATEGORIES, " AND ")}),
scaled AS (SELECT * REPLACE ({format_columns(_MIN_MAX_SCALED, ["tenure", "monthly_charges", "total_charges"])}) FROM usable)
SELECT row_id, ([{format_columns("{c}::DOUBLE", _NUMBERS)}] || {INDICATOR_LISTS})::DOUBLE[] AS features, churn
FROM scaled, (SELECT {format_columns("list_sort(list(DISTINCT {c})) AS {c}_levels", SUBSCRIBER_CATEGORIES)} FROM usable)"""
