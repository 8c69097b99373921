SELECT request_id, w.*
FROM request_pages JOIN whole_reviews w USING (business_id, page_offset)
WHERE is_current
