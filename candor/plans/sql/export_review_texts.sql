SELECT request_id, id || chr(9) || review AS line_text FROM request_reviews
