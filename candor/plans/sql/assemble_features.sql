WITH packed AS (
    SELECT row_id, list(slot::INT ORDER BY slot) AS slots, list(weight ORDER BY slot) AS weights
    FROM archive_features GROUP BY row_id
)
SELECT
    row_id, id, is_training,
    (SELECT count(*) + 7 FROM archive_vocabulary)::INT AS vector_size,
    coalesce(slots, []) AS slots,
    coalesce(weights, []) AS weights
FROM review_archive LEFT JOIN packed USING (row_id)
