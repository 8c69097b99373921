SELECT id, business_id, ranking_score, row_number() OVER (ORDER BY ranking_score DESC, id) - 1 AS rank_no
FROM newest_scores
