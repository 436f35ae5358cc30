WITH split AS (
    SELECT line_id, file_name,
           list_transform(
               list_transform(string_split(line_text, ','), lambda piece: trim(piece, ' ')),
               lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                              THEN substring(f, 2, length(f) - 2) ELSE f END
           ) AS f
    FROM label_lines
    WHERE trim(line_text, ' ') <> ''
),
checked AS (
    SELECT *,
           len(f) = 4
               AND regexp_full_match(f[1], '[0-9]{1,18}')
               AND (f[2] = '' OR regexp_full_match(f[2], '-?[0-9]{1,18}(\.[0-9]+)?'))
               AND f[3] IN ('', '0', '1', '0.0', '1.0')
               AND f[4] IN ('', '0', '1', '2', '0.0', '1.0', '2.0') AS is_valid
    FROM split
    WHERE f[1] <> 'user_id'
)
SELECT line_id, file_name, is_valid,
       CASE WHEN is_valid THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
       CASE WHEN is_valid THEN TRY_CAST(f[2] AS DOUBLE) END AS reg_label,
       CASE WHEN is_valid THEN TRY_CAST(f[3] AS INTEGER) END AS binaryclass_label,
       CASE WHEN is_valid THEN TRY_CAST(f[4] AS INTEGER) END AS multiclass_label
FROM checked
