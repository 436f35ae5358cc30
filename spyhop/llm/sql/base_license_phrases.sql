WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
stretches AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER four_words AS stretch
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW four_words AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    )
),
phrases (phrase, label) AS (
    VALUES
        ('under the mit license ', 'mit'),
        ('apache license version 2 ', 'apache-2'),
        ('cc by nc ', 'cc-by-nc')
),
places AS (
    SELECT doc_id, place, label FROM stretches JOIN phrases ON starts_with(stretch, phrase)
)
SELECT
    doc_id,
    n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
