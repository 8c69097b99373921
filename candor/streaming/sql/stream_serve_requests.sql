SELECT
    request_id, r.business_id,
    count(band) AS reviews,
    count(*) FILTER (band = 'highly trustable') AS highly_trustable,
    count(*) FILTER (band = 'trustable') AS trustable,
    count(*) FILTER (band = 'unreliable') AS unreliable,
    count(*) FILTER (band = 'highly unreliable') AS highly_unreliable,
    min(ranking_score) AS lowest_score
FROM valid_requests r LEFT JOIN request_reviews USING (request_id) LEFT JOIN block_scores USING (fetch_id, block_no)
GROUP BY ALL
