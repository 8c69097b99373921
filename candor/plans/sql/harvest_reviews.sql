SELECT
    request_id, business_id, page_offset, block_no,
    id, uid, rating, review_month, review_day, review_year, review,
    user_id, member_year, user_level, excellent, very_good, average, poor, terrible
FROM request_reviews
