SELECT
    if(isfinite(rating), rating, NULL) AS rating,
    coalesce(review <> '', false) AS has_text,
    len([n FOR n IN [excellent, very_good, average, poor, terrible] IF isfinite(n) AND n > 0]) > 0 AS has_history,
    count(*) AS reviews,
    count(*) FILTER (is_fake) AS fake_reviews,
    fake_reviews / reviews AS fake_share
FROM scored_reviews
GROUP BY 1, 2, 3
