WITH cells AS (
    SELECT request_id, is_training, generate_subscripts(features, 1) - 1 AS slot, unnest(features) AS x
    FROM valid_feature_lines
), training AS (
    SELECT request_id, slot, avg(x) AS training_mean, min(x) AS training_min, max(x) AS training_max
    FROM cells WHERE is_training GROUP BY ALL
)
SELECT
    request_id, slot, training_mean, training_min, training_max,
    avg(x) AS test_mean,
    count(*) FILTER (x < training_min OR x > training_max) AS test_outside
FROM cells JOIN training USING (request_id, slot)
WHERE NOT is_training
GROUP BY ALL
