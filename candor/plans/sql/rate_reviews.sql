SELECT
    score_id, request_id, id, ranking_score, band,
    ranking_score < 0 AS is_fake,
    CASE WHEN ranking_score > 0 THEN 1 WHEN ranking_score <= 0 THEN -1 END AS prediction
FROM logged_scores
