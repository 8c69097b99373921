WITH announced AS (
    SELECT business_id, unnest(generate_series(0, coalesce(last_link, 0), 10))::INT AS page_offset
    FROM (SELECT DISTINCT business_id FROM list_pages) LEFT JOIN hotel_pagers USING (business_id)
)
SELECT
    business_id,
    count(*) AS pages_announced,
    count(fetch_id) AS pages_landed,
    min(page_offset) FILTER (fetch_id IS NULL) AS next_offset,
    pages_landed = pages_announced AS is_ready
FROM announced LEFT JOIN (SELECT * FROM list_fetches WHERE is_current) USING (business_id, page_offset)
GROUP BY business_id
