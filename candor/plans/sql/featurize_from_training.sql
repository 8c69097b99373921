WITH vocabulary AS (
    SELECT term, ln(((SELECT count(*) FROM review_archive WHERE is_training) + 1) / (count(*) + 1)) AS idf
    FROM archive_tokens JOIN review_archive USING (row_id)
    WHERE is_training
    GROUP BY term
    ORDER BY sum(term_count) DESC, term
    LIMIT 262144
)
SELECT
    row_id,
    coalesce(list(term ORDER BY term) FILTER (idf IS NOT NULL), []) AS terms,
    coalesce(list(term_count * idf ORDER BY term) FILTER (idf IS NOT NULL), []) AS weights,
    coalesce(sum(term_count) FILTER (idf IS NULL), 0)::INT AS unknown_tokens
FROM review_archive LEFT JOIN archive_tokens USING (row_id) LEFT JOIN vocabulary USING (term)
WHERE NOT is_training
GROUP BY row_id
