SELECT r.*, ranking_score, ranking_score < 0 AS is_fake FROM newest_rows r JOIN newest_scores USING (id)
