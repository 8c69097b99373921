WITH kernels AS (
    SELECT vector_id, tanh(0.1 * coalesce(text_dot + numerics_dot, 0)) AS kernel
    FROM (SELECT row_id, vector_id FROM review_archive, model_vectors) LEFT JOIN archive_dots USING (row_id, vector_id)
)
SELECT
    vector_id,
    count(kernel) AS reviews,
    avg(kernel) AS mean_kernel,
    min(kernel) AS min_kernel,
    count(*) FILTER (kernel >= 0.999) AS saturated
FROM model_vectors LEFT JOIN kernels USING (vector_id)
GROUP BY vector_id
