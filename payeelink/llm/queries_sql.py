"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS row_no,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), places AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS onward
    FROM (SELECT kind, id, row_no, len(words) AS n_words, unnest(words) AS word,
                 unnest(range(len(words))) AS place FROM split)
), windows AS (
    SELECT DISTINCT id AS item_id, len(onward) AS width, onward AS passage
    FROM places WHERE kind = 'item' AND len(onward) = least(n_words, 10)
), hit_words AS (
    SELECT row_no, item_id, unnest(range(place, place + width)) AS word_no
    FROM (SELECT row_no, place, onward[:width] AS passage
          FROM places, (SELECT DISTINCT width FROM windows) WHERE kind = 'document')
    JOIN windows USING (passage)
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM hit_words GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_no) WHERE kind = 'document'
"""
