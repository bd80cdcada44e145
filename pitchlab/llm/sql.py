"""Independent DuckDB SQL reference implementations of selected queries, used by the tests."""

EXACT_DUPLICATE_GROUPS = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM contents
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
           unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INTEGER + 1]
            FOR i IN range(1, 160, 5)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to,
       true AS intact
FROM payloads
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), ngrams AS (
    SELECT item_id, width,
           unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS ngram
    FROM (SELECT *, least(len(words), 10) AS width FROM texts WHERE item_id IS NOT NULL)
    WHERE width > 0
), windows AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
           unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS ngram
    FROM texts, (SELECT DISTINCT width FROM ngrams)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
        FROM windows JOIN ngrams USING (ngram)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""
