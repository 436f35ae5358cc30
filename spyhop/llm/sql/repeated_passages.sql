WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
    FROM documents
),
strings AS (
    SELECT doc_id, start, md5_number(bytes[start + 1 : start + 400]) AS digest
    FROM (SELECT *, unnest(range(n_bytes - 399)) AS start FROM texts)
),
repeats AS (
    SELECT doc_id, start FROM strings QUALIFY count(*) OVER (PARTITION BY digest) > 1
),
-- What stays lies between one repeat's end and the next one's start, or the end of the text.
gaps AS (
    SELECT doc_id, is_repeat, start AS stop, lag(start + 400, 1, 0) OVER in_order AS first
    FROM (
        SELECT doc_id, start, true AS is_repeat FROM repeats
        UNION ALL SELECT doc_id, n_bytes, false FROM texts
    )
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY start)
    QUALIFY stop > first OR first = 0
)
SELECT
    doc_id,
    n_bytes,
    (n_bytes - sum(stop - first))::BIGINT AS n_removed,
    count(*) FILTER (is_repeat) AS n_spans,
    sha256(unhex(string_agg(hex(bytes[first + 1 : stop]), '' ORDER BY first))) AS kept_sha256,
    bool_or(is_repeat) AS has_repeats
FROM gaps JOIN texts USING (doc_id)
GROUP BY doc_id, n_bytes
