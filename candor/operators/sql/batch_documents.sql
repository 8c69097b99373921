-- The reviews of all valid requests and the valid training lines.
SELECT
    {is_training: is_training, source_id: source_id, page_offset: page_offset, block_no: block_no, id: id} AS document,
    *
FROM (
    SELECT false AS is_training, request_id AS source_id, * FROM request_reviews
    UNION ALL BY NAME
    SELECT true AS is_training, line_id AS source_id, 0 AS page_offset, 0 AS block_no, * FROM training_reviews
)
