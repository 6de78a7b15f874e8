"""DuckDB SQL equivalents of the outlier jobs."""

from functools import reduce

from fitloom.jobs.outliers import OUTLIER_COLUMNS
from fitloom.jobs.shared_sql import format_columns, all_finite

_COMPLETE_SALES = f"SELECT row_id, {format_columns('{c}', OUTLIER_COLUMNS)} FROM house_sales WHERE {all_finite(OUTLIER_COLUMNS)}"


def _filter_sql(condition: str) -> str:
    return f"{_COMPLETE_SALES} QUALIFY {format_columns(condition, OUTLIER_COLUMNS, ' AND ')}"


WITHIN_THREE_DEVIATIONS = _filter_sql(
    "abs({c} - avg({c}) OVER ()) <= 3 * stddev_pop({c}) OVER ()"
)

WITHIN_MAD_LIMIT = _filter_sql(
    "0.6745 * abs({c} - median({c}) OVER ()) <= 3 * mad({c}::DOUBLE) OVER ()"
)

WITHIN_PERCENTILES = _filter_sql(
    "{c} BETWEEN quantile_cont({c}, 0.05) OVER () - 1e-9 AND quantile_cont({c}, 0.95) OVER () + 1e-9"
)


def _iqr_filter_sql(rows: str, column: str) -> str:
    q1, q3 = (
        f"quantile_cont({column}, {quantile}) OVER ()" for quantile in (0.25, 0.75)
    )
    return f"SELECT * FROM ({rows}) QUALIFY {column} BETWEEN {q1} - 1.5 * ({q3} - {q1}) AND {q3} + 1.5 * ({q3} - {q1})"


WITHIN_IQR_FENCES = reduce(_iqr_filter_sql, OUTLIER_COLUMNS, _COMPLETE_SALES)

_LIMITS = """
list({c} ORDER BY {c})[15 * count(*) // 100 + 1] AS {c}_low,
list({c} ORDER BY {c})[count(*) - count(*) // 5] AS {c}_high"""

WINSORIZED = f"""
SELECT row_id, {format_columns("least(greatest({c}, {c}_low), {c}_high) AS {c}", OUTLIER_COLUMNS)}
FROM ({_COMPLETE_SALES}), (SELECT {format_columns(_LIMITS, OUTLIER_COLUMNS)} FROM ({_COMPLETE_SALES}))"""

IN_DENSE_NEIGHBOURHOODS = """
WITH places AS (SELECT row_id, x_km, y_km FROM house_sales WHERE isfinite(x_km) AND isfinite(y_km)),
neighbours AS (
    SELECT a.row_id, b.row_id AS other FROM places a JOIN places b ON b.x_km BETWEEN a.x_km - 0.5 AND a.x_km + 0.5
    WHERE (a.x_km - b.x_km) * (a.x_km - b.x_km) + (a.y_km - b.y_km) * (a.y_km - b.y_km) <= 0.4::DOUBLE * 0.4::DOUBLE),
cores AS (SELECT row_id FROM neighbours GROUP BY row_id HAVING count(*) >= 5)
SELECT *, row_id IN (FROM cores) AS is_core FROM places
WHERE row_id IN (SELECT row_id FROM neighbours WHERE other IN (FROM cores))"""
