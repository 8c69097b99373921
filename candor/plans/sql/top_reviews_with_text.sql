SELECT
    s.business_id,
    if(ranking_score < 0, 'fake', 'genuine') AS report,
    row_number() OVER (
        PARTITION BY s.business_id, report ORDER BY if(ranking_score < 0, ranking_score, -ranking_score), id
    )::INT - 1 AS rank_no,
    id, ranking_score, uid, rating, review
FROM newest_scores s LEFT JOIN newest_rows USING (id)
QUALIFY rank_no < 10
