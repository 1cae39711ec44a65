"""DuckDB reference queries over the corpus tables, covering the job outputs that can be expressed in SQL."""

URL_RULE_MATCHES = """
WITH located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules (domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM located
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""

ARCHIVED_PAYLOADS = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(payload_bytes >= 100 AND page_id > first_page, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_page, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY html) AS first_page FROM pages)
"""

BASE_RULE_COUNTS = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
),
repeated_windows AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, start,
            list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM worded)
    )
    WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated_windows)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM (
    SELECT *, list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM worded
)
LEFT JOIN repeats USING (doc_id)
"""

BASE_LICENSE_PHRASES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id,
        CASE WHEN words[i - 1] IN ('mit', 'apache') THEN words[i - 1]
             WHEN i > 2 AND words[i - 2] = 'general' AND words[i - 1] = 'public' THEN 'gpl' END AS label,
        i - if(label = 'gpl', 3, 2) AS start
    FROM (SELECT *, unnest(list_filter(range(2, len(words) + 1), lambda i: words[i] = 'license')) AS i FROM worded)
    WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(start) AS first_word,
    max(start) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded
LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id a, y.doc_id b, count(*) common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a
    JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.size + y.size - common)
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, any_value(size) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached
JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept, sha256(spaced) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced FROM documents)
WINDOW equal AS (PARTITION BY spaced)
"""

EMBEDDING_DEVIATIONS = """
WITH quantised AS (
    SELECT vec_id, [floor(256 * entry::DOUBLE)::BIGINT FOR entry IN embedding] AS x
    FROM embeddings
    WHERE len([1 FOR entry IN embedding IF isfinite(entry)]) = len(embedding)
),
totals AS (
    SELECT dimension, count(*) AS n, sum(entry) AS total
    FROM (SELECT unnest(x) AS entry, unnest(range(len(x))) AS dimension FROM (SELECT DISTINCT x FROM quantised))
    GROUP BY dimension
),
deviations AS (
    SELECT vec_id, n, sum((n * entry - total) * (n * entry - total))::BIGINT AS deviation
    FROM (SELECT vec_id, unnest(x) AS entry, unnest(range(len(x))) AS dimension FROM quantised)
    JOIN totals USING (dimension)
    GROUP BY vec_id, n
)
SELECT vec_id, unnest([1, 2, 3, 4]) AS component, n, deviation FROM deviations
"""
