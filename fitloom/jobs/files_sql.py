"""DuckDB SQL for the expected results of the file export and database round trips."""

EXPORTED_ARTICLES = "SELECT row_id, nullif(title, '') AS title, nullif(body, '') AS body, label FROM articles"

ROUND_TRIPPED_SALES = """
SELECT CASE WHEN isfinite(price) THEN price END AS price, area, CASE WHEN isfinite(age) THEN age END AS age, postcode
FROM (SELECT * FROM house_sales UNION ALL SELECT * FROM house_sales)"""
