-- Every training line with its fifteen fields and its verdict.
WITH split AS (
    SELECT *, [nullif(field, '') FOR field IN string_split(line_text, chr(9))] AS f FROM training_lines
)
SELECT
    line_id, file_name, line_no,
    try_cast(f[1] AS BIGINT) AS id, f[2] AS uid, try_cast(f[3] AS DOUBLE) AS rating,
    f[4] AS review_month, try_cast(f[5] AS INT) AS review_day, try_cast(f[6] AS INT) AS review_year,
    f[7] AS review, f[8] AS user_id, try_cast(f[9] AS DOUBLE) AS member_year, try_cast(f[10] AS DOUBLE) AS user_level,
    try_cast(f[11] AS DOUBLE) AS excellent, try_cast(f[12] AS DOUBLE) AS very_good,
    try_cast(f[13] AS DOUBLE) AS average,
    try_cast(f[14] AS DOUBLE) AS poor, try_cast(f[15] AS DOUBLE) AS terrible,
    CASE
        WHEN line_no <= 1 THEN 'header'
        WHEN coalesce(line_text, '') = '' THEN 'blank'
        WHEN regexp_matches(line_text, '[\r\n]') OR len(f) <> 15 THEN 'bad_shape'
        WHEN id IS NULL OR NOT regexp_full_match(f[1], '-?\d+') THEN 'bad_id'
        WHEN list_bool_or(
            [
                NOT regexp_full_match(x, '-?\d+') OR try_cast(x AS INT) IS NULL
                FOR x IN f[5:6] IF x IS NOT NULL
            ] || [
                NOT regexp_full_match(x, '-?\d+(\.\d+)?([eE][-+]?\d+)?') OR isfinite(try_cast(x AS DOUBLE)) IS NOT TRUE
                FOR x IN [f[3]] || f[9:15] IF x IS NOT NULL
            ]
        ) THEN 'bad_number'
        ELSE 'good'
    END AS verdict
FROM split
