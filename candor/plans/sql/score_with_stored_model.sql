SELECT
    row_id, id,
    coalesce(sum(alpha * tanh(0.1 * (text_dot + numerics_dot))), 0) - 5 AS ranking_score,
    if(ranking_score > 0, 1, -1) AS prediction,
    CASE
        WHEN ranking_score > 0.05 THEN 'highly trustable'
        WHEN ranking_score >= 0 THEN 'trustable'
        WHEN ranking_score > -0.05 THEN 'unreliable'
        WHEN ranking_score <= -0.05 THEN 'highly unreliable'
    END AS band
FROM review_archive LEFT JOIN archive_dots USING (row_id)
WHERE NOT is_training
GROUP BY row_id, id
