-- The announced offsets of each valid request.
SELECT request_id, location_id, business_id, unnest(generate_series(0, coalesce(last_link, 0), 10))::INT AS page_offset
FROM valid_requests LEFT JOIN hotel_pagers USING (business_id)
