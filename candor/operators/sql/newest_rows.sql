SELECT * FROM review_archive QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, row_id DESC) = 1
