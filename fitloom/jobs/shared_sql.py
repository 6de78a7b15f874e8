"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable, Sequence

from fitloom.jobs.datasets import HOUSE_FEATURES

PLACEHOLDERS = "('?', '!', '#', '@', '$', '%', '^', '&', '*', '~')"
HOUSE_COLUMNS = ("house_id", "sale_date", "price", *HOUSE_FEATURES, "postcode")
HOUSE_TEXT_COLUMNS = ("sale_date", "postcode")
SUBSCRIBER_COLUMNS = (
    "customer_id",
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "tenure",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "contract_term",
    "paperless_billing",
    "payment_method",
    "monthly_charges",
    "total_charges",
    "churn",
)
SUBSCRIBER_NUMERIC_COLUMNS = ("senior_citizen", "tenure", "monthly_charges")
SUBSCRIBER_TEXT_COLUMNS = tuple(
    name for name in SUBSCRIBER_COLUMNS if name not in SUBSCRIBER_NUMERIC_COLUMNS
)

CLASSIFIED_CASES_CTE = """cases AS (
    SELECT DISTINCT score_id, run_id, actual_class AS actual, probabilities,
           list_position(probabilities, list_max(probabilities)) - 1 AS prediction
    FROM holdout_scores
    WHERE actual_class >= 0 AND actual_class < len(probabilities)
      AND len(list_filter(probabilities, lambda p: isfinite(p))) = len(probabilities))"""
CASE_LOG_LOSS = (
    "-ln(least(greatest(probabilities[actual + 1], pow(2, -52)), 1 - pow(2, -52)))"
)


def format_columns(template: str, columns: Iterable, separator: str = ", ") -> str:
    """Substitute each column for ``{c}`` in the template and join the results with the separator."""
    return separator.join(template.replace("{c}", str(column)) for column in columns)


def all_finite(columns: Iterable[str]) -> str:
    return format_columns("isfinite({c}::DOUBLE)", columns, " AND ")


def is_text(column: str) -> bool:
    return column in HOUSE_TEXT_COLUMNS + SUBSCRIBER_TEXT_COLUMNS


def present(column: str) -> str:
    """Build an expression that replaces placeholder tokens and non-finite values with null."""
    return f"CASE WHEN {f'{column} NOT IN {PLACEHOLDERS}' if is_text(column) else all_finite([column])} THEN {column} END"


def mode_sql(table: str, column: str) -> str:
    values_query = f"SELECT {present(column)} AS v FROM {table}"
    return f"(SELECT v FROM ({values_query}) WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1)"


def impute_sql(table: str, columns: Iterable[str], statistic: str | None) -> str:
    """Build a query that imputes numeric columns with ``statistic`` (the mode if None) and strings with the mode."""

    def build_fill_expr(column: str) -> str:
        if is_text(column) or statistic is None:
            return mode_sql(table, column)
        return f"(SELECT {statistic}(({present(column)})::DOUBLE) FROM {table})"

    return f"SELECT row_id, {', '.join(f'coalesce({present(c)}, {build_fill_expr(c)}) AS {c}' for c in columns)} FROM {table}"


def md5_prefix_sql(expr: str) -> str:
    return f"('0x' || substr(md5({expr}), 1, 8))::BIGINT"


SHUFFLE_RANK = md5_prefix_sql("'42:' || row_id")


def in_train_split(train_fraction: float) -> str:
    return f"{SHUFFLE_RANK} < {train_fraction} * 4294967296"


def parse_number_sql(expr: str) -> str:
    is_numeric = rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


def cells_of(table: str, keys: str, columns: Sequence[str]) -> str:
    """Build a query that unpivots columns into ``keys``, ``feature`` (name), ``place`` (index) and ``x`` (value)."""
    selects = (
        f"SELECT {keys}, '{c}' AS feature, {i} AS place, {c}::DOUBLE AS x FROM {table}"
        for i, c in enumerate(columns)
    )
    return " UNION ALL ".join(selects)


def is_top_k(k: int) -> str:
    return f"row_number() OVER (ORDER BY score DESC NULLS LAST, place DESC) <= {k}"


# Gaussian naive Bayes in long format: trains on fitted(model, label, feature, x) and scores
# asked(model, row_id, feature, x).
NAIVE_BAYES_CTE = """
smoothing AS (
    SELECT model, 1e-9 * max(v) AS extra
    FROM (SELECT model, var_pop(x) AS v FROM fitted GROUP BY model, feature) GROUP BY model),
normals AS (
    SELECT model, label, feature, count(*) AS n, avg(x) AS mean, var_pop(x) + any_value(extra) AS variance
    FROM fitted JOIN smoothing USING (model) GROUP BY model, label, feature),
likelihoods AS (
    SELECT row_id, normals.label, ln(any_value(n)) - sum(ln(variance) + pow(x - mean, 2) / variance) / 2 AS log_odds
    FROM asked JOIN normals USING (model, feature) GROUP BY row_id, normals.label),
posteriors AS (
    SELECT row_id, first(label ORDER BY log_odds DESC, label) AS prediction,
           1 / sum(exp(log_odds - best)) AS probability
    FROM (SELECT *, max(log_odds) OVER (PARTITION BY row_id) AS best FROM likelihoods) GROUP BY row_id)"""
