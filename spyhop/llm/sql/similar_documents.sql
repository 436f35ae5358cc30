WITH RECURSIVE ngrams AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[first : first + 4], ' ')
        FOR first IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS ngram
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
    WHERE len(words) > 0
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM ngrams
),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one JOIN sized AS other USING (ngram)
    WHERE one.doc_id != other.doc_id
    GROUP BY one.doc_id, one.size, other.doc_id, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner
)
SELECT
    doc_id,
    min(origin) AS class_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
    doc_id = min(origin) AS kept
FROM reached
GROUP BY doc_id
