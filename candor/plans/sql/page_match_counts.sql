WITH found AS (
    SELECT fetch_id, count(*) AS blocks, count_if(is_cut) AS cut, count_if(review_month = '') AS undated
    FROM review_blocks GROUP BY fetch_id
)
SELECT
    fetch_id, business_id, page_offset,
    len(regexp_extract_all(page, '<div id=review_\d'))::INT AS cards,
    coalesce(found.blocks, 0)::INT AS blocks,
    (cards - coalesce(found.blocks, 0))::INT AS lost,
    coalesce(cut, 0)::INT AS cut,
    coalesce(undated, 0)::INT AS undated
FROM list_fetches LEFT JOIN found USING (fetch_id)
WHERE html IS NOT NULL
