"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

# Compare all 100-byte windows and remove every byte covered by a repeat of an earlier window.
PASSAGE_LOSSES = """
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), bytes AS (
    SELECT doc_id, unnest(range(n_bytes)) AS place, unnest(regexp_extract_all(digits, '..')) AS byte
    FROM texts
), windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING) AS content
    FROM bytes
), judged AS (
    SELECT doc_id, place, byte, length(content) = 200
        AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS is_later
    FROM windows
), covered AS (
    SELECT *, bool_or(is_later) OVER (in_order ROWS 99 PRECEDING) AS removed,
        bool_or(is_later) OVER (in_order ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS follows
    FROM judged WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND follows IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM (SELECT doc_id, n_bytes FROM texts) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id, n_bytes
"""

URL_VERDICTS = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

ARCHIVED_PAYLOADS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS holder
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || five)::INT + 1, 1)
        FOR five IN regexp_extract_all(bits, '.{5}')], '') AS payload_digest,
    if(holder = page_id, 'response', 'revisit') AS record_type,
    nullif(holder, page_id) AS refers_to
FROM payloads
"""

# Evaluate every filter permutation on every document, encoding each failed filter as a letter.
FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, list_filter([
        if(len(words) < 200, 'A', NULL),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', NULL),
        if(100 * len(regexp_extract_all(content, '[A-Z]')) > 2 * length(content), 'C', NULL),
        if(regexp_matches(content, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', NULL)
    ], lambda letter: letter IS NOT NULL) AS failed
    FROM texts
), orders AS (
    SELECT translate(number::VARCHAR, '12345', 'ABCDE') AS filter_order,
        string_split(filter_order, '') AS letters
    FROM range(12345, 54322) AS numbers(number)
    WHERE list_sort(letters) = ['A', 'B', 'C', 'D', 'E']
), steps AS (
    SELECT *, letters[step] AS letter, list_contains(failed, letter) AS fails,
        list_has_any(failed, letters[:step - 1]) AS is_gone
    FROM judged, orders, range(1, 6) AS places(step)
)
SELECT part, filter_order, step::INT AS step,
    count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
    count(*) FILTER (fails AND NOT is_gone) AS removed,
    count(*) FILTER (fails AND is_gone) AS redundant,
    count(*) FILTER (failed = [letter]) AS unique_fails,
    count(*) FILTER (fails AND NOT is_gone AND is_good) AS good_lost,
    count(*) FILTER (fails AND NOT is_gone AND is_toxic) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM steps LEFT JOIN (
    SELECT doc_id, bool_or(quality = 1) AS is_good, bool_or(toxic = 1) AS is_toxic
    FROM labels GROUP BY doc_id) USING (doc_id)
GROUP BY part, filter_order, step, letter
"""
