WITH page_counts AS (
    SELECT request_id, business_id, count(*) AS pages_announced, count(fetch_id) AS pages_landed
    FROM request_pages LEFT JOIN (SELECT * FROM list_fetches WHERE is_current) USING (business_id, page_offset)
    GROUP BY ALL
)
SELECT
    request_id, p.business_id, pages_announced, pages_landed,
    count(id) AS reviews,
    count(DISTINCT id) AS distinct_reviews,
    count(*) FILTER (is_cut) AS cut,
    count(*) FILTER (review = '') AS without_text,
    count(*) FILTER (NOT has_profile) AS without_profile
FROM page_counts p LEFT JOIN request_reviews USING (request_id)
GROUP BY ALL
