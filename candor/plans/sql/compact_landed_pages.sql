SELECT
    kind, page_key,
    count(*) AS fetches,
    count(*) - count(page) AS failures,
    max(fetch_id) FILTER (is_current) AS fetch_id,
    max(page) FILTER (is_current) AS cleaned
FROM (
    SELECT 'list' AS kind, business_id || '/' || page_offset AS page_key, fetch_id, page, is_current FROM list_fetches
    UNION ALL SELECT 'detail', review_id::VARCHAR, fetch_id, page, is_current FROM detail_fetches
    UNION ALL SELECT 'profile', uid, fetch_id, page, is_current FROM profile_fetches
)
GROUP BY kind, page_key
