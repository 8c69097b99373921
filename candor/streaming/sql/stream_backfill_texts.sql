SELECT b.fetch_id, block_no, id, d.fetch_id AS detail_fetch_id, coalesce(detail_text, '') AS review
FROM review_blocks b
LEFT JOIN detail_texts d
    ON d.review_id = b.id AND detail_text <> ''
    AND d.fetched_at BETWEEN b.fetched_at AND b.fetched_at + INTERVAL 24 HOURS
WHERE is_cut
QUALIFY row_number() OVER (PARTITION BY b.fetch_id, block_no ORDER BY d.fetched_at, d.fetch_id) = 1
