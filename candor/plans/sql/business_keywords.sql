WITH counted AS (
    SELECT business_id, term, term_count, count(*) OVER (PARTITION BY term) AS doc_count
    FROM archive_tokens JOIN newest_rows USING (row_id)
), weighted AS (
    SELECT business_id, term, sum(term_count) * ln(((SELECT count(*) FROM newest_rows) + 1) / (doc_count + 1)) AS weight
    FROM counted
    WHERE business_id IS NOT NULL
    GROUP BY business_id, term, doc_count
)
SELECT
    business_id,
    row_number() OVER (PARTITION BY business_id ORDER BY round(weight, 9) DESC, term)::INT - 1 AS rank_no,
    term, weight
FROM weighted
QUALIFY rank_no < 20
