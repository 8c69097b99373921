WITH standing AS (
    SELECT * FROM logged_scores
    WHERE ranking_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_id, id ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT
    business_id,
    row_number() OVER (PARTITION BY business_id ORDER BY ranking_score, id)::INT - 1 AS rank_no,
    id, ranking_score
FROM standing
WHERE ranking_score < 0
QUALIFY rank_no < 10
