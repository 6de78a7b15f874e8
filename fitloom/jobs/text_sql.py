"""DuckDB reference queries for the article title jobs that do not require stemming."""

from fitloom.jobs.shared_sql import md5_prefix_sql

TITLE_WORDS = """
SELECT row_id, words, list_filter(words, lambda w: NOT list_contains(stop_words, w)) AS content_words
FROM (SELECT row_id, list_transform(regexp_extract_all(coalesce(title, ''), '[A-Za-z]+'), lambda w: lower(w)) AS words
      FROM articles),
     (SELECT list(word) AS stop_words FROM word_lists WHERE list_name = 'stop')"""

# DuckDB lowercases a dotted capital I to a plain i, whereas Unicode's default case mapping keeps the dot.
_LOWERCASE_TITLE = "lower(replace(coalesce(title, ''), chr(304), 'i' || chr(775)))"

TITLE_VECTORS = rf"""
WITH titles AS (SELECT row_id, regexp_extract_all({_LOWERCASE_TITLE}, '(?:[^ \t\n[:punct:]]|'')+') AS words FROM articles),
padded AS (
    SELECT row_id, ([0, 0, 0, 0, 0, 0, 0, 0] || ids)[-8:] AS word_ids
    FROM (SELECT row_id, list_transform(words, lambda w: (1 + {md5_prefix_sql("w")} % 9999)::INT) AS ids FROM titles))
SELECT row_id, word_ids, list(weights ORDER BY place) AS vectors
FROM (SELECT *, unnest(word_ids) AS row_no, unnest(range(8)) AS place FROM padded)
JOIN network_weights USING (row_no) WHERE matrix_name = 'word_embedding' GROUP BY row_id, word_ids"""
