WITH months AS (
    SELECT number, lower(unnest([strftime(first_day, '%B'), strftime(first_day, '%b')])) AS name
    FROM (SELECT number, make_date(2000, number, 1) AS first_day FROM range(1, 13) numbers(number))
)
SELECT
    business_id,
    if(number IS NOT NULL AND review_year BETWEEN 1000 AND 9999, printf('%d-%02d', review_year, number), 'unknown')
        AS written_month,
    count(*) AS reviews,
    count(*) FILTER (is_fake) AS fake_reviews,
    fake_reviews / reviews AS fake_share
FROM scored_reviews LEFT JOIN (SELECT DISTINCT * FROM months) ON name = lower(review_month)
WHERE business_id IS NOT NULL
GROUP BY 1, 2
