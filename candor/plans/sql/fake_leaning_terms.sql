WITH counted AS (
    SELECT term, count(*) FILTER (is_fake) AS fake_reviews, count(*) FILTER (NOT is_fake) AS genuine_reviews
    FROM scored_reviews JOIN archive_tokens USING (row_id)
    GROUP BY term
)
SELECT
    *,
    ((fake_reviews + 1) / (SELECT count(*) + 2 FROM scored_reviews WHERE is_fake))
        / ((genuine_reviews + 1) / (SELECT count(*) + 2 FROM scored_reviews WHERE NOT is_fake)) AS lift
FROM counted
