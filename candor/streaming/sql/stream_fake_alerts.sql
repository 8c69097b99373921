SELECT fetch_id, block_no, business_id, id, uid, ranking_score, band
FROM review_blocks JOIN block_scores USING (fetch_id, block_no)
WHERE ranking_score < 0
