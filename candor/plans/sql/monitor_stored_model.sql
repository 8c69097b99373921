WITH scored AS (
    SELECT
        row_id, is_training,
        make_timestamp(epoch_us(loaded_at)) AS loaded_utc,
        coalesce(sum(alpha * tanh(0.1 * (text_dot + numerics_dot))), 0) - 5 AS ranking_score
    FROM review_archive LEFT JOIN archive_dots USING (row_id)
    GROUP BY ALL
)
SELECT
    year(loaded_utc) || 'Q' || quarter(loaded_utc) AS quarter,
    is_training,
    count(*) AS reviews,
    count(*) FILTER (ranking_score <= 0) AS outliers,
    1 - outliers / reviews AS inlier_rate,
    avg(ranking_score) AS mean_score
FROM scored
GROUP BY 1, 2
