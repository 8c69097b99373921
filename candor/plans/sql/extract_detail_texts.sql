SELECT review_id, fetch_id, detail_text AS review, match_count, text_versions
FROM detail_texts
JOIN (SELECT review_id, count(DISTINCT nullif(detail_text, '')) AS text_versions FROM detail_texts GROUP BY review_id)
    USING (review_id)
WHERE is_current
