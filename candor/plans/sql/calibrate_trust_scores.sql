WITH scored AS (
    SELECT id, is_training, coalesce(sum(alpha * tanh(0.1 * (text_dot + numerics_dot))), 0) - 5 AS ranking_score
    FROM newest_rows LEFT JOIN archive_dots USING (row_id)
    GROUP BY id, is_training
), counted AS (
    SELECT
        *,
        count(*) FILTER (is_training) OVER () AS vetted,
        count(*) FILTER (is_training) OVER (
            ORDER BY ranking_score RANGE BETWEEN UNBOUNDED PRECEDING AND 1e-10 FOLLOWING
        ) AS vetted_as_low
    FROM scored
)
SELECT
    id, ranking_score, vetted, vetted_as_low,
    (vetted_as_low + 1) / (vetted + 1) AS p_value,
    p_value <= 0.1 AS is_suspect
FROM counted
WHERE NOT is_training
