-- The non-zero numerics of each archive row, with their place among the seven.
SELECT *
FROM (
    SELECT
        row_id,
        unnest(range(7)) AS place,
        unnest(['#rating', '#member_year', '#excellent', '#very_good', '#average', '#poor', '#terrible']) AS feature,
        unnest([rating, member_year, excellent, very_good, average, poor, terrible]) AS weight
    FROM review_archive
)
WHERE isfinite(weight) AND weight <> 0
