"""DuckDB reference queries for the scaling jobs."""

from collections.abc import Sequence

from fitloom.jobs.scaling import SIZE_FEATURES
from fitloom.jobs.shared_sql import cells_of, format_columns, all_finite


def _scale_sql(
    leading_columns: str, features: Sequence[str], centre: str, divisor: str
) -> str:
    scaled_exprs = format_columns(
        f"({{c}} - {centre}) / coalesce(nullif({divisor}, 0), 1) AS {{c}}", features
    )
    cast_query = f"SELECT * REPLACE ({format_columns('{c}::DOUBLE AS {c}', features)}) FROM house_sales"
    return f"SELECT {leading_columns}, {scaled_exprs}, price FROM ({cast_query}) WHERE {all_finite([*features, 'price'])}"


LINEARLY_SCALED = " UNION ALL ".join(
    _scale_sql(
        f"row_id, '{mode}' AS mode", [*SIZE_FEATURES, "dwellings"], centre, divisor
    )
    for mode, centre, divisor in [
        ("standard", "avg({c}) OVER ()", "stddev_pop({c}) OVER ()"),
        ("min_max", "min({c}) OVER ()", "max({c}) OVER () - min({c}) OVER ()"),
        ("max_abs", "0", "max(abs({c})) OVER ()"),
    ]
)

ROBUSTLY_SCALED = _scale_sql(
    "row_id",
    [*SIZE_FEATURES, "waterfront"],
    "median({c}) OVER ()",
    "quantile_cont({c}, 0.75) OVER () - quantile_cont({c}, 0.25) OVER ()",
)

QUANTILE_LEVELS = f"""
WITH used AS (SELECT * FROM house_sales WHERE {all_finite([*SIZE_FEATURES, "price"])}),
cells AS ({cells_of("used", "row_id, price", SIZE_FEATURES)}),
ordered AS (SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) - 1 AS spot,
                   coalesce(lead(x) OVER (PARTITION BY feature ORDER BY x), x) AS next FROM cells),
steps AS (SELECT unnest(range(least(1000, n))) AS j, greatest(least(1000, n) - 1, 1) AS last, n
          FROM (SELECT count(*) AS n FROM used)),
landmarks AS (
    SELECT feature, x + (next - x) * (j * (n - 1) % last / last) AS mark,
           min(j / last) AS lowest, max(j / last) AS highest
    FROM ordered JOIN steps ON spot = j * (n - 1) // last GROUP BY ALL),
levels AS (
    SELECT row_id, price, c.feature,
           CASE WHEN above.lowest = 0 THEN 0 WHEN below.highest = 1 THEN 1
                WHEN x = below.mark THEN (below.lowest + below.highest) / 2
                ELSE below.highest + (above.lowest - below.highest) * (x - below.mark) / (above.mark - below.mark)
           END AS level
    FROM cells c
    ASOF JOIN landmarks below ON c.feature = below.feature AND x >= below.mark
    ASOF JOIN landmarks above ON c.feature = above.feature AND x <= above.mark)
SELECT row_id, {format_columns("max(level) FILTER (feature = '{c}') AS {c}", SIZE_FEATURES)}, price
FROM levels GROUP BY row_id, price"""
