-- The well-formed feature lines that have their request's commonest width.
WITH numbers AS (
    SELECT
        line_id, request_id, is_training,
        try_cast(string_split(line_text, chr(9))[1] AS BIGINT) AS id,
        try_cast(string_split(line_text, chr(9))[2:] AS DOUBLE[]) AS features
    FROM feature_lines
    WHERE regexp_full_match(line_text, '-?\d+(\t-?\d+(\.\d+)?([eE][-+]?\d+)?)+')
), well_formed AS (
    SELECT *, count(*) OVER (PARTITION BY request_id, len(features)) AS alike
    FROM numbers
    WHERE id IS NOT NULL AND list_bool_and([isfinite(x) IS TRUE FOR x IN features])
)
SELECT * EXCLUDE (alike)
FROM well_formed
QUALIFY rank() OVER (PARTITION BY request_id ORDER BY alike DESC, len(features) DESC) = 1
