SELECT
    make_timestamp(epoch_us(scored_at))::DATE AS scored_on,
    coalesce(band, 'unscored') AS band,
    count(*) AS scores,
    min(ranking_score) AS lowest_score,
    max(ranking_score) AS highest_score
FROM logged_scores
GROUP BY 1, 2
