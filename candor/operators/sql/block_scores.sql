-- The stored model's score of every review block.
WITH amounts AS (
    SELECT fetch_id, block_no, unnest(regexp_extract_all(lower(review), '[a-z'']+')) AS feature, 1 AS weight
    FROM whole_reviews
    UNION ALL BY NAME
    SELECT
        fetch_id, block_no,
        unnest(['#rating', '#member_year', '#excellent', '#very_good', '#average', '#poor', '#terrible']) AS feature,
        unnest([rating, member_year, excellent, very_good, average, poor, terrible]) AS weight
    FROM whole_reviews
), kernels AS (
    SELECT fetch_id, block_no, alpha * tanh(0.1 * sum(weight * factor)) AS share
    FROM amounts JOIN model_weights USING (feature)
    GROUP BY fetch_id, block_no, vector_id, alpha
)
SELECT
    fetch_id, block_no,
    coalesce(sum(share), 0) - 5 AS ranking_score,
    CASE
        WHEN ranking_score > 0.05 THEN 'highly trustable'
        WHEN ranking_score >= 0 THEN 'trustable'
        WHEN ranking_score > -0.05 THEN 'unreliable'
        WHEN ranking_score <= -0.05 THEN 'highly unreliable'
    END AS band
FROM review_blocks LEFT JOIN kernels USING (fetch_id, block_no)
GROUP BY fetch_id, block_no
