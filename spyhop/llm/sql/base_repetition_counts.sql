WITH texts AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
stretches AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight_words AS stretch
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW eight_words AS (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING)
    QUALIFY place >= 7
),
repeats AS (
    SELECT doc_id, place FROM stretches QUALIFY count(*) OVER (PARTITION BY doc_id, stretch) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_covered
    FROM (SELECT doc_id, unnest(generate_series(place - 7, place)) AS word FROM repeats)
    GROUP BY doc_id
),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_again
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(n_again, 0) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id)
