"""DuckDB reference queries for the exact corpus jobs, run against views named after the tables.

They compare words directly, without hashes or fingerprints, and provide the expected results for the jobs' tests.
"""

WORDS_LEFT_AFTER_REPEATS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
    FROM places WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place, size = 50 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT *, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT is_item, id, text_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), stretches AS (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM places
), windows AS (
    SELECT id AS item_id, ahead AS passage FROM stretches WHERE is_item AND len(ahead) = least(n_words, 10)
), probes AS (
    SELECT id, place, ahead, unnest((SELECT list(DISTINCT len(passage)) FROM windows)) AS size
    FROM stretches WHERE NOT is_item
), hits AS (
    SELECT id, item_id, unnest(range(place, place + len(passage))) AS place
    FROM probes JOIN windows ON ahead[:size] = passage
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""
