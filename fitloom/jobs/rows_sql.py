"""DuckDB reference queries for the row splitting, filtering and join jobs."""

from fitloom.jobs.shared_sql import SHUFFLE_RANK


def _shuffle_sql(table: str) -> str:
    row_number_expr = f"row_number() OVER (ORDER BY {SHUFFLE_RANK}, row_id)"
    return (
        f"SELECT row_id, {row_number_expr} AS place, count(*) OVER () AS n FROM {table}"
    )


THREE_WAY_SPLIT = f"""
SELECT row_id, CASE WHEN place <= 7 * n // 10 THEN 'train'
                    WHEN place <= 7 * n // 10 + (2 * (n - 7 * n // 10) + 2) // 3 THEN 'test'
                    ELSE 'validation' END AS split_name
FROM ({_shuffle_sql("house_sales")})"""

TWO_WAY_SPLIT = f"SELECT row_id, if(place <= 8 * n // 10, 'train', 'test') AS split_name FROM ({_shuffle_sql('patients')})"

SLICED_SUBSCRIBERS = """
SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_no, row_id, customer_id, tenure, total_charges
FROM subscribers WHERE total_charges IS DISTINCT FROM ' '
QUALIFY row_no < 5 OR row_no BETWEEN 45 AND 54 OR row_no = 488"""

ALIGNED_SALES = """
SELECT row_id, area, age, price, area IS NOT NULL AS in_features, price IS NOT NULL AS in_target
FROM (SELECT row_id, area, age FROM house_sales WHERE area IS NOT NULL AND isfinite(age))
FULL JOIN (SELECT row_id, price FROM house_sales WHERE isfinite(price) AND price > 0) USING (row_id)"""

INLIER_SALES = """
SELECT * FROM house_sales WHERE isfinite(price) AND area IS NOT NULL
QUALIFY abs(price - avg(price) OVER ()) <= 3 * stddev_pop(price) OVER ()
    AND abs(area - avg(area) OVER ()) <= 3 * stddev_pop(area) OVER ()"""

NUMERIC_SALES = (
    "SELECT * EXCLUDE (house_id, sale_date, postcode, price), price FROM house_sales"
)

DECODED_SPECIES = """
SELECT row_id, species, word AS species_name
FROM flowers LEFT JOIN word_lists ON list_name = 'species' AND code = species"""
