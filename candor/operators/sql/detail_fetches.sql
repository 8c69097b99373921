-- Each distinct detail fetch with its cleaned page.
SELECT
    *,
    lower(replace(replace(html, chr(10), ''), '"', '')) AS page,
    html IS NOT NULL AND row_number() OVER (
        PARTITION BY review_id ORDER BY html IS NULL, fetched_at DESC, fetch_id DESC
    ) = 1 AS is_current
FROM (SELECT DISTINCT * FROM detail_pages)
