SELECT
    location_id, business_id,
    count(*) AS reviews,
    count(*) FILTER (is_fake) AS fake_reviews,
    avg(rating) FILTER (isfinite(rating)) AS mean_rating,
    avg(rating) FILTER (isfinite(rating) AND NOT is_fake) AS genuine_rating,
    row_number() OVER (
        PARTITION BY location_id ORDER BY round(genuine_rating, 9) DESC NULLS LAST, business_id
    ) - 1 AS rank_no
FROM scored_reviews
WHERE location_id IS NOT NULL AND business_id IS NOT NULL
GROUP BY location_id, business_id
