SELECT fetch_id, block_no, id, uid, rating, review_month, review_day, review_year, review, is_cut
FROM review_blocks
