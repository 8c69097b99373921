WITH kept AS (
    SELECT * FROM logged_scores
    WHERE ranking_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, request_id ORDER BY scored_at DESC, score_id DESC) = 1
), moved AS (
    SELECT lag(band) OVER w AS from_band, band AS to_band, abs(ranking_score - lag(ranking_score) OVER w) AS shift
    FROM kept
    WINDOW w AS (PARTITION BY id ORDER BY scored_at, score_id)
)
SELECT from_band, to_band, count(*) AS moves, avg(shift) AS mean_shift
FROM moved
WHERE from_band IS NOT NULL
GROUP BY ALL
