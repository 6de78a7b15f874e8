"""DuckDB SQL equivalents of the cleaning jobs."""

from fitloom.jobs.datasets import SUBSCRIBER_FLAGS
from fitloom.jobs.shared_sql import (
    HOUSE_COLUMNS,
    SUBSCRIBER_COLUMNS,
    format_columns,
    impute_sql,
    is_text,
    parse_number_sql,
    present,
)

PLACEHOLDERS_AS_NULL = f"SELECT row_id, {', '.join(f'{present(c)} AS {c}' for c in SUBSCRIBER_COLUMNS)} FROM subscribers"

MEAN_FILLED = impute_sql("subscribers", SUBSCRIBER_COLUMNS, "avg")

MEDIAN_FILLED = impute_sql(
    "house_sales",
    ["sale_date", "price", "bedrooms", "lot_area", "age", "postcode"],
    "median",
)

MODE_FILLED = impute_sql("house_sales", HOUSE_COLUMNS, None)

ZERO_FILLED = f"""
SELECT row_id, {", ".join(f"coalesce({present(c)}, {"'0'" if is_text(c) else 0}) AS {c}" for c in SUBSCRIBER_COLUMNS)}
FROM subscribers"""

COMPLETE_SUBSCRIBERS = f"""
SELECT * FROM subscribers WHERE {format_columns("{c} IS NOT NULL", map(present, SUBSCRIBER_COLUMNS), " AND ")}"""

DISTINCT_SALES = f"""
SELECT min(row_id) AS row_id,
       {", ".join(c if is_text(c) else f"CASE WHEN NOT isnan({c}::DOUBLE) THEN {c} END AS {c}" for c in HOUSE_COLUMNS)}
FROM house_sales GROUP BY ALL"""

PARSED_CHARGES = f"""
SELECT *, CASE WHEN raw_text IS NULL THEN 'missing' WHEN amount IS NULL THEN 'bad' ELSE 'ok' END AS status
FROM (SELECT row_id, total_charges AS raw_text, {parse_number_sql("total_charges")} AS amount FROM subscribers)"""

FLAG_CODES = (
    "CASE gender WHEN 'Female' THEN 1 WHEN 'Male' THEN 0 END AS gender, "
    + format_columns(
        "CASE WHEN {c} = 'Yes' THEN 1 WHEN {c} IN ('No', 'No internet service', 'No phone service') THEN 0 END AS {c}",
        SUBSCRIBER_FLAGS,
    )
)

ENCODED_FLAGS = f"SELECT row_id, {FLAG_CODES} FROM subscribers"

SALE_MONTHS = r"""
SELECT row_id, sale_date, year(day)::INT AS sale_year, month(day)::INT AS sale_month
FROM (SELECT *, CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d-\d\d|\d{8}T\d{6}')
                     THEN try_strptime(sale_date, ['%Y-%m-%d', '%Y%m%dT%H%M%S']) END AS day FROM house_sales)"""
