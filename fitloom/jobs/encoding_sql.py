"""DuckDB SQL equivalents of the encoding jobs."""

from fitloom.jobs.datasets import SUBSCRIBER_CATEGORIES
from fitloom.jobs.shared_sql import (
    PLACEHOLDERS,
    SUBSCRIBER_NUMERIC_COLUMNS,
    SUBSCRIBER_TEXT_COLUMNS,
    format_columns,
)

_RANK = "dense_rank() OVER (ORDER BY {c} NULLS LAST) - 1"

RANKED_SALES = f"""
SELECT row_id, {format_columns(_RANK + " AS {c}", ["sale_date", "price", "x_km", "postcode"])}
FROM house_sales WHERE isfinite(price) AND isfinite(x_km)"""

RANKED_CATEGORIES = f"""
SELECT {format_columns(f"({_RANK})::DOUBLE AS {{c}}", SUBSCRIBER_TEXT_COLUMNS)}, row_id, {", ".join(SUBSCRIBER_NUMERIC_COLUMNS)}
FROM subscribers"""

SPARSE_INDICATORS = f"""
SELECT row_id, (max(sale_date_rank) OVER () + max(postcode_rank) OVER () + 2)::INT AS width,
       [sale_date_rank, max(sale_date_rank) OVER () + 1 + postcode_rank]::INT[] AS positions,
       ['sale_date_' || coalesce(sale_date, 'nan'), 'postcode_' || coalesce(postcode, 'nan')] AS indicator_names
FROM (SELECT *, {format_columns(_RANK + " AS {c}_rank", ["sale_date", "postcode"])} FROM house_sales)"""

_LEVELS = format_columns(
    f"list_sort(list(DISTINCT {{c}}) FILTER ({{c}} NOT IN {PLACEHOLDERS}))[2:] AS {{c}}_levels",
    SUBSCRIBER_CATEGORIES,
)
INDICATOR_LISTS = format_columns(
    "list_transform({c}_levels, lambda level: (level IS NOT DISTINCT FROM {c})::INT)",
    SUBSCRIBER_CATEGORIES,
    " || ",
)

DUMMIES = f"SELECT row_id, {INDICATOR_LISTS} AS dummies FROM subscribers, (SELECT {_LEVELS} FROM subscribers)"


def _digits_sql(base: int) -> str:
    place_values = f"list_filter(list_transform(range(40, -1, -1), lambda e: pow({base}, e)), lambda unit: unit <= k)"
    return f"list_transform({place_values}, lambda unit: (code // unit::BIGINT % {base})::INT)"


POSTCODE_DIGITS = f"""
WITH firsts AS (SELECT row_id, min(row_id) OVER (PARTITION BY postcode) AS first_seen FROM house_sales),
codes AS (SELECT row_id, dense_rank() OVER (ORDER BY first_seen) AS code, count(DISTINCT first_seen) OVER () AS k
          FROM firsts)
SELECT row_id, code, {_digits_sql(2)} AS binary_digits, {_digits_sql(5)} AS base5_digits FROM codes"""

HASHED_COUNTS = f"""
SELECT row_id, {format_columns("len(list_filter(buckets, lambda b: b = {c}))::INT AS col_{c}", range(8))}
FROM (SELECT row_id, [{format_columns("('0x' || right(md5({c}), 1))::INT % 8", SUBSCRIBER_TEXT_COLUMNS)}] AS buckets FROM subscribers)"""
