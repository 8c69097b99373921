SELECT
    is_training, source_id,
    id, uid, rating, review_month, review_day, review_year, review,
    user_id, member_year, user_level, excellent, very_good, average, poor, terrible
FROM (
    SELECT row_id AS source_id, * FROM review_archive WHERE NOT is_training
    UNION ALL BY NAME
    SELECT line_id AS source_id, true AS is_training, * FROM training_reviews
)
