-- Each logged score once, with its band; both are null if it is missing.
SELECT
    *,
    CASE
        WHEN ranking_score > 0.05 THEN 'highly trustable'
        WHEN ranking_score >= 0 THEN 'trustable'
        WHEN ranking_score > -0.05 THEN 'unreliable'
        WHEN ranking_score <= -0.05 THEN 'highly unreliable'
    END AS band
FROM (SELECT DISTINCT * REPLACE (if(isfinite(ranking_score), ranking_score, NULL) AS ranking_score) FROM score_log)
