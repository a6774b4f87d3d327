"""DuckDB reference queries for the benchmark contamination and substring deduplication jobs.

The queries read from views named after the input tables.
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
starts AS (
    SELECT row_no, is_item, id, place, n_words,
           list(word) OVER (PARTITION BY row_no ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row_no, is_item, id, len(words) AS n_words,
                 unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM texts)
),
windows AS (
    SELECT id::VARCHAR AS item_id, ahead FROM starts
    WHERE is_item AND len(ahead) = least(n_words, 10)
),
phrases AS (
    SELECT row_no, place, ahead[:width] AS ahead
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(ahead)) FROM windows)) AS width
          FROM starts WHERE NOT is_item)
),
hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT row_no, item_id, unnest(range(place, place + len(ahead))) AS word_no
          FROM phrases JOIN windows USING (ahead))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.row_no IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
"""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
starts AS (
    SELECT *, CASE WHEN place + 12 <= n_words THEN string_agg(word, ' ') OVER (
                  PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
              END AS phrase
    FROM (SELECT row_no, doc_id, len(words) AS n_words,
                 unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM texts)
),
repeats AS (
    SELECT *, phrase IS NOT NULL
              AND coalesce(doc_id > min(doc_id) OVER (PARTITION BY phrase), false) AS repeated
    FROM starts
),
covered AS (
    SELECT *, bool_or(repeated) OVER (
                  PARTITION BY row_no ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW
              ) AS removed
    FROM repeats
),
totals AS (
    SELECT row_no, count(*) FILTER (removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM covered GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN totals USING (row_no)
"""
