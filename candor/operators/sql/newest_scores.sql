SELECT * FROM logged_scores
WHERE ranking_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY scored_at DESC, score_id DESC) = 1
