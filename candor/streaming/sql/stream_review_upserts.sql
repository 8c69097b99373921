SELECT
    id, fetch_id, business_id, uid, rating, review_month, review_day, review_year, review,
    count(DISTINCT fetch_id) OVER (PARTITION BY id) AS fetches
FROM review_blocks
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, block_no DESC) = 1
