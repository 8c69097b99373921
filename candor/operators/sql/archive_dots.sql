-- The two parts of the dot product of each archive row with each stored support vector that shares a slot with it.
SELECT
    row_id, vector_id, alpha,
    sum(if(is_text, amount * factor, 0)) AS text_dot,
    sum(if(is_text, 0, amount * factor)) AS numerics_dot
FROM (
    SELECT row_id, true AS is_text, term AS feature, term_count AS amount FROM archive_words
    UNION ALL
    SELECT row_id, false, feature, weight FROM archive_numerics
) JOIN model_weights USING (feature)
GROUP BY ALL
