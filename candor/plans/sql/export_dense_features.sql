WITH dense AS (
    SELECT row_id, list(coalesce(term_count, 0) * idf ORDER BY slot) AS weights
    FROM (SELECT row_id, term, slot, idf FROM archive_vocabulary, review_archive WHERE slot < 100)
    LEFT JOIN archive_tokens USING (row_id, term)
    GROUP BY row_id
)
SELECT
    is_training, id,
    list_concat(
        weights, [if(isfinite(x), x, 0) FOR x IN [rating, member_year, excellent, very_good, average, poor, terrible]]
    ) AS features
FROM review_archive LEFT JOIN dense USING (row_id)
