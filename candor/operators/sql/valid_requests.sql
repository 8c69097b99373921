SELECT DISTINCT request_id, location_id, business_id
FROM trust_requests
WHERE location_id IS NOT NULL AND business_id IS NOT NULL
