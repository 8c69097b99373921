-- The last pager link of each hotel's current first page.
SELECT
    business_id,
    coalesce(
        [link::INT FOR link IN regexp_extract_all(html, 'data-offset="(\d+)"', 1) IF try_cast(link AS INT) >= 0][-1], 0
    ) AS last_link
FROM list_fetches
WHERE is_current AND page_offset = 0
