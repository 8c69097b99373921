SELECT
    request_id, page_offset,
    '/Hotel_Review-g' || r.location_id || '-d' || business_id
        || if(page_offset = 0, '', '-or' || page_offset) AS url_path,
    CASE WHEN count(html) > 0 THEN 'landed' WHEN count(fetch_id) > 0 THEN 'failed' ELSE 'missing' END AS page_state
FROM request_pages r LEFT JOIN list_pages USING (business_id, page_offset)
GROUP BY ALL
