SELECT *
FROM (
    SELECT
        document,
        unnest(range(7)) AS place,
        unnest(['#rating', '#member_year', '#excellent', '#very_good', '#average', '#poor', '#terrible']) AS feature,
        unnest([rating, member_year, excellent, very_good, average, poor, terrible]) AS weight
    FROM batch_documents
)
WHERE weight <> 0
