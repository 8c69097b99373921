WITH listed AS (
    SELECT 'fake' AS report, ranking_score AS position, * FROM logged_scores WHERE ranking_score < 0
    UNION ALL SELECT 'genuine', -ranking_score, * FROM logged_scores WHERE ranking_score >= 0
    UNION ALL SELECT 'total', -ranking_score, * FROM logged_scores
)
SELECT
    request_id, report,
    row_number() OVER (PARTITION BY request_id, report ORDER BY position NULLS LAST, id) - 1 AS rank_no,
    id, ranking_score, band
FROM listed
QUALIFY report = 'total' OR rank_no < 10
