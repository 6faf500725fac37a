"""DuckDB reference queries for some of the jobs. Tests run them on the same tables to verify the jobs' output."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT true AS is_doc, doc_id AS id, text FROM documents
    UNION ALL
    SELECT false, item_id, text FROM benchmark
), split AS (
    SELECT is_doc, id, row_number() OVER () AS row_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT is_doc, id, row_id, least(len(words), 10) AS size,
           unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM split
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), windows AS (
    SELECT CAST(id AS VARCHAR) AS item, run, size FROM runs WHERE NOT is_doc AND len(run) = size
), candidates AS (
    SELECT id, start, run, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM runs WHERE is_doc
), hit_words AS (
    SELECT id, item, unnest(range(start, start + w.size)) AS place
    FROM candidates c JOIN windows w ON c.run[:c.size] = w.run
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE is_doc
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS largest_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id < largest_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN largest_id END AS refers_to
FROM payloads
"""
