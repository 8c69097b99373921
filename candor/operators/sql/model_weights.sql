-- What one unit of a term or of a numeric adds to the dot product with each stored support vector.
WITH features AS (
    SELECT term AS feature, slot, idf FROM model_terms
    UNION ALL
    SELECT
        unnest(['#rating', '#member_year', '#excellent', '#very_good', '#average', '#poor', '#terrible']),
        unnest(range(7)) + (SELECT coalesce(max(slot) + 1, 0) FROM model_terms),
        1
)
SELECT vector_id, alpha, feature, idf * weight AS factor
FROM (SELECT vector_id, alpha, unnest(entries, recursive := true) FROM model_vectors) JOIN features USING (slot)
WHERE weight IS NOT NULL
