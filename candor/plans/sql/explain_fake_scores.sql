WITH known AS (
    SELECT row_id, count(*)::INT AS terms FROM archive_words JOIN model_terms USING (term) GROUP BY row_id
)
SELECT
    row_id, id,
    coalesce(sum(alpha * tanh(0.1 * (text_dot + numerics_dot))), 0) - 5 AS ranking_score,
    coalesce(sum(alpha * tanh(0.1 * text_dot)), 0) - 5 AS text_only_score,
    coalesce(sum(alpha * tanh(0.1 * numerics_dot)), 0) - 5 AS numerics_only_score,
    coalesce(terms, 0) AS known_terms
FROM review_archive LEFT JOIN known USING (row_id) LEFT JOIN archive_dots USING (row_id)
WHERE NOT is_training
GROUP BY row_id, id, terms
HAVING ranking_score < 0
