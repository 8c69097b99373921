SELECT
    business_id, page_offset, block_no, id, review,
    CASE
        WHEN NOT is_cut THEN 'list'
        WHEN NOT has_detail THEN 'no_page'
        WHEN review = '' THEN 'no_text'
        ELSE 'detail'
    END AS origin
FROM whole_reviews
WHERE is_current
