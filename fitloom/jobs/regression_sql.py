"""DuckDB reference queries for the least-squares regression jobs."""

from collections.abc import Sequence

from fitloom.jobs.shared_sql import format_columns, all_finite, present, in_train_split


def with_residual(query: str, terms: Sequence[str]) -> str:
    """Add the price ``residual`` from a Gram-Schmidt least-squares fit on the rows where ``trains`` is true."""
    aliases = [f"t{i}" for i in range(len(terms))]
    term_exprs = ", ".join(
        f"({term})::DOUBLE AS {alias}" for term, alias in zip(terms, aliases)
    )
    query = f"SELECT *, price AS residual, {term_exprs} FROM ({query})"
    for i, alias in enumerate(aliases):
        over_training = f"({{c}}, {alias}) FILTER (trains) OVER ()"
        residual_template = f"{{c}} - regr_intercept{over_training} - regr_slope{over_training} * {alias} AS {{c}}"
        query = f"SELECT * REPLACE ({format_columns(residual_template, ['residual', *aliases[i + 1 :]])}) FROM ({query})"
    return query


def mean_filled_sales(
    features: Sequence[str], condition: str, train_condition: str
) -> str:
    imputed_exprs = (
        f"coalesce({present(c)}, avg({present(c)}) FILTER (trains) OVER ()) AS {c}"
        for c in features
    )
    sales_query = (
        f"SELECT *, {train_condition} AS trains FROM house_sales WHERE {condition}"
    )
    return (
        f"SELECT row_id, price, trains, {', '.join(imputed_exprs)} FROM ({sales_query})"
    )


def _split_sales_sql(features: Sequence[str]) -> str:
    return f"SELECT *, {in_train_split(0.8)} AS trains FROM house_sales WHERE {all_finite([*features, 'price'])}"


PRICES_FROM_AREA = f"""
SELECT row_id, price AS actual, price - residual AS prediction
FROM ({with_residual(_split_sales_sql(["area"]), ["area"])}) WHERE NOT trains"""

_MONOMIALS = (
    "area",
    "grade",
    "age",
    "area::DOUBLE * area",
    "area::DOUBLE * grade",
    "area * age",
    "grade::DOUBLE * grade",
    "grade * age",
    "age * age",
)

QUADRATIC_PRICES = f"""
SELECT row_id, [1, {format_columns("{c}", _MONOMIALS)}]::DOUBLE[] AS terms, price AS actual, price - residual AS prediction
FROM ({with_residual(_split_sales_sql(["area", "grade", "age"]), _MONOMIALS)}) WHERE NOT trains"""

_FEATURES = ("area", "lot_area", "bedrooms", "bathrooms", "grade", "age")
_IS_INLIER = "abs({c} - avg({c}) FILTER (trains) OVER ()) <= 3 * stddev_pop({c}) FILTER (trains) OVER ()"
_TRIMMED = f"""
SELECT * FROM ({mean_filled_sales(_FEATURES, "isfinite(price)", in_train_split(0.8))})
QUALIFY NOT trains OR ({format_columns(_IS_INLIER, [*_FEATURES, "price"], " AND ")})"""

PRICE_REPORT = f"""
WITH fitted AS ({with_residual(_TRIMMED, _FEATURES)})
SELECT (SELECT count(*) FROM fitted WHERE trains) AS n_train, count(*) AS n_test, avg(residual * residual) AS mse,
       sqrt(mse) AS rmse, avg(abs(residual)) AS mae, avg(residual) AS mean_error,
       median(abs(residual)) AS median_absolute_error, 1 - mse / var_pop(price) AS r2,
       1 - var_pop(residual) / var_pop(price) AS explained_variance,
       1 - (1 - r2) * (n_test - 1) / nullif(n_test - 7, 0) AS adj_r2
FROM fitted WHERE NOT trains"""
