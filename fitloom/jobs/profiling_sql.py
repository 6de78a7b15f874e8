"""DuckDB reference queries for the profiling jobs."""

from collections.abc import Sequence
from itertools import combinations

from fitloom.jobs.datasets import (
    FLOWER_MEASUREMENTS,
    PATIENT_FEATURES,
    WINE_MEASUREMENTS,
)
from fitloom.jobs.profiling import HOUSE_NUMERIC_COLUMNS
from fitloom.jobs.shared_sql import (
    HOUSE_COLUMNS,
    PLACEHOLDERS,
    SUBSCRIBER_COLUMNS,
    SUBSCRIBER_TEXT_COLUMNS,
    cells_of,
    format_columns,
    all_finite,
    is_text,
)

_UNION = " UNION ALL "


def _value(column: str) -> str:
    return (
        column
        if is_text(column)
        else f"CASE WHEN {all_finite([column])} THEN {column} END"
    )


def _describe_column_sql(column: str) -> str:
    numeric_expr = "NULL::DOUBLE" if is_text(column) else f"({_value(column)})::DOUBLE"
    zero_count_expr = (
        "NULL::BIGINT" if is_text(column) else f"count(*) FILTER ({column} = 0)"
    )
    return f"""
    SELECT '{column}' AS column_name,
           replace(replace(typeof(any_value({column})), 'VARCHAR', 'STRING'), 'INTEGER', 'INT') AS column_type,
           count(*) AS n_rows, count(*) - count({_value(column)}) AS n_missing, {zero_count_expr} AS n_zeros,
           min({numeric_expr}) AS min_value, avg({numeric_expr}) AS mean_value, max({numeric_expr}) AS max_value,
           stddev_samp({numeric_expr}) AS std_dev
    FROM house_sales"""


COLUMN_DESCRIPTIONS = _UNION.join(map(_describe_column_sql, HOUSE_COLUMNS))

MISSING_COUNTS = _UNION.join(
    f"""SELECT '{c}' AS column_name, count(*) - count({c}) AS n_null, count({c}) - count({_value(c)}) AS n_non_finite,
               count(*) FILTER ({c}::VARCHAR IN {PLACEHOLDERS}) AS n_marked FROM subscribers"""
    for c in SUBSCRIBER_COLUMNS
)

DUPLICATE_WINES = f"""
SELECT min(row_id) AS first_row_id, count(*) AS n_copies
FROM wines GROUP BY {", ".join(map(_value, [*WINE_MEASUREMENTS, "quality"]))} HAVING count(*) > 1"""

TEXT_VALUE_COUNTS = format_columns(
    """SELECT '{c}' AS column_name, {c} AS cell_value, count(*) AS n_rows
       FROM subscribers WHERE {c} IS NOT NULL GROUP BY {c}""",
    SUBSCRIBER_TEXT_COLUMNS,
    _UNION,
)

CLASS_HISTOGRAM = f"""
WITH cells AS (
    SELECT * FROM ({cells_of("subscribers", "churn", ["tenure", "monthly_charges"])})
    WHERE churn IN ('Yes', 'No') AND isfinite(x)),
ranges AS (
    SELECT feature, min(x) - (min(x) = max(x))::INT / 2 AS lo, max(x) + (min(x) = max(x))::INT / 2 AS hi
    FROM cells GROUP BY feature),
counts AS (
    SELECT feature, churn, least(floor(10 * (x - lo) / (hi - lo)), 9)::INT AS bin, count(*) AS n
    FROM cells JOIN ranges USING (feature) GROUP BY ALL),
bins AS (SELECT *, unnest(range(10))::INT AS bin FROM (SELECT *, unnest(['Yes', 'No']) AS churn FROM ranges))
SELECT feature, churn, bin, lo + bin * (hi - lo) / 10 AS bin_start, lo + (bin + 1) * (hi - lo) / 10 AS bin_end,
       coalesce(n, 0) AS n_rows
FROM bins LEFT JOIN counts USING (feature, churn, bin)"""


def _correlation_sql(a: str, b: str) -> str:
    return f"nullif(corr({_value(a)}, {_value(b)}), 'NaN'::DOUBLE)"


CORRELATED_PAIRS = _UNION.join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows, {_correlation_sql(a, b)} AS correlation,
               coalesce(abs({_correlation_sql(a, b)}) > 0.9, false) AS flagged
        FROM house_sales WHERE {all_finite([a, b])}"""
    for a, b in combinations(HOUSE_NUMERIC_COLUMNS, 2)
)


def _readiness_sql(name: str, table: str, columns: Sequence[str]) -> str:
    values = ", ".join(f"({_value(column)})::DOUBLE" for column in columns)
    correlations = ", ".join(
        f"abs({_correlation_sql(a, b)})" for a, b in combinations(columns, 2)
    )
    return f"""
    SELECT '{name}' AS table_name, false AS has_strings, min(list_count([{values}])) < {len(columns)} AS null_values,
           count(DISTINCT [{values}]) < count(*) AS duplicates,
           coalesce(list_max([{correlations}]) > 0.9, false) AS multicollinearity, false AS pca_done
    FROM {table}"""


READINESS = _UNION.join(
    [
        _readiness_sql("patients", "patients", [*PATIENT_FEATURES, "death_event"]),
        _readiness_sql("wines", "wines", [*WINE_MEASUREMENTS, "quality"]),
        _readiness_sql("flowers", "flowers", [*FLOWER_MEASUREMENTS, "species"]),
        _readiness_sql("house_sales_numeric", "house_sales", HOUSE_NUMERIC_COLUMNS),
        "SELECT unnest(['house_sales', 'subscribers']), true, NULL, NULL, NULL, NULL",
    ]
)

VIOLATIONS = _UNION.join(
    [
        "SELECT 'garage' AS column_name, 'absent' AS violation, NULL::BIGINT AS n_rows, NULL::BIGINT AS first_row_id",
        "SELECT 'postcode', 'text', NULL, NULL",
        *(
            f"""SELECT '{c}', 'missing', count(*), min(row_id) FROM house_sales
                WHERE {_value(c)} IS NULL HAVING count(*) > 0"""
            for c in ("price", "area", "age", "postcode", "grade")
        ),
    ]
)


def _task_kind_sql(table: str, column: str) -> str:
    value_expr = (
        column if is_text(column) else f"nullif({column}::DOUBLE, 'NaN'::DOUBLE)"
    )
    default_kind = "none" if is_text(column) else "continuous"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           if(count(DISTINCT [{value_expr}]) = 2, 'categorical', '{default_kind}') AS kind,
           if(count(DISTINCT {value_expr}) = 2, 'categorical', '{default_kind}') AS kind_without_missing
    FROM {table}"""


TASK_KINDS = _UNION.join(
    [_task_kind_sql("subscribers", column) for column in SUBSCRIBER_COLUMNS]
    + [
        _task_kind_sql("patients", column)
        for column in (*PATIENT_FEATURES, "death_event")
    ]
)
