WITH training AS (
    SELECT term, count(*) AS training_count FROM batch_tokens WHERE document.is_training GROUP BY term
), sizes AS (
    SELECT request_id, count(*) + (SELECT count(*) FROM training_reviews) AS documents
    FROM request_reviews GROUP BY request_id
), weighted AS (
    SELECT
        document, term AS feature,
        term_count * ln(
            (documents + 1) / (count(*) OVER (PARTITION BY request_id, term) + coalesce(training_count, 0) + 1)
        ) AS weight
    FROM batch_tokens JOIN sizes ON request_id = document.source_id LEFT JOIN training USING (term)
    WHERE NOT document.is_training
    UNION ALL
    SELECT document, feature, weight FROM batch_numerics WHERE NOT document.is_training
)
SELECT document.source_id AS request_id, document.page_offset, document.block_no, document.id, feature, weight
FROM weighted
WHERE weight <> 0
