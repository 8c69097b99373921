-- The text on every distinct detail fetch that landed.
SELECT
    review_id, fetch_id, fetched_at, is_current,
    coalesce(texts[-1], '') AS detail_text,
    len(texts)::INT AS match_count
FROM (
    SELECT *, regexp_extract_all(page, 'id=review_' || review_id || '>([^\r\x{85}\x{2028}\x{2029}]*?)</p>', 1) AS texts
    FROM detail_fetches WHERE html IS NOT NULL
)
