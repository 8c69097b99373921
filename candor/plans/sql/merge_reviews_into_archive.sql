WITH sightings AS (
    SELECT *, false AS is_training FROM whole_reviews
    WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, block_no DESC) = 1
), changed AS (
    SELECT s.*, if(t.id IS NULL, 'inserted', 'updated') AS outcome
    FROM sightings s LEFT JOIN newest_rows t ON t.id = s.id
    WHERE t.id IS NULL OR (NOT t.is_training AND s.fetched_at > t.loaded_at)
)
SELECT
    id, uid, rating, review_month, review_day, review_year, review,
    user_id, member_year, user_level, excellent, very_good, average, poor, terrible,
    business_id, is_training, outcome
FROM (
    SELECT * FROM changed
    UNION ALL BY NAME
    SELECT *, 'kept' AS outcome FROM newest_rows ANTI JOIN changed USING (id)
)
