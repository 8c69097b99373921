SELECT
    lower(uid) AS uid,
    count(*) AS reviews,
    count(*) FILTER (is_fake) AS fake_reviews,
    fake_reviews / reviews AS fake_share,
    count(DISTINCT business_id) FILTER (is_fake) AS businesses_hit,
    min(ranking_score) AS lowest_score,
    first(id ORDER BY ranking_score, id) AS worst_id
FROM scored_reviews
WHERE uid IS NOT NULL
GROUP BY 1
