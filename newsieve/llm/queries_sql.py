"""DuckDB reference SQL for some of the functions in `queries`."""

REPEATED_PASSAGE_REMOVAL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS passage
    FROM words
), judged AS (
    SELECT doc_id, word, place,
        place + 19 <= n AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
            AS is_later
    FROM windows
), covered AS (
    SELECT *, bool_or(is_later) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW
    ) AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

EXACT_NEIGHBOURS = """
WITH whole AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        list_dot_product(q.components, v.components)::BIGINT AS score
    FROM whole q JOIN whole v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM pages
), records AS (
    SELECT *, nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, i, 5))::INT]
        FOR i IN range(1, 160, 5)
    ], '') AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM records
"""

INFILLING_EXAMPLES = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units, len(units) AS n,
        [('0x' || substr(sha256('1:' || doc_id), i, 8))::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT doc_id, whole, n,
        least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(units[1:low], ''), '') AS before,
        coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(units[high + 1:n], ''), '') AS behind,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(before) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN whole
        WHEN 'psm' THEN '<P>' || before || '<S>' || behind || '<M>' || middle
        ELSE '<S>' || behind || '<P>' || before || '<M>' || middle END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
