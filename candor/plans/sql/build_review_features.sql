WITH vocabulary AS (
    SELECT
        term,
        row_number() OVER (ORDER BY sum(term_count) DESC, term) - 1 AS slot,
        ln(((SELECT count(*) FROM batch_documents) + 1) / (count(*) + 1)) AS idf
    FROM batch_tokens
    GROUP BY term
    QUALIFY slot < 262144
)
SELECT unnest(document), slot, term AS feature, term_count * idf AS weight
FROM batch_tokens JOIN vocabulary USING (term)
WHERE idf <> 0
UNION ALL
SELECT unnest(document), (SELECT count(*) FROM vocabulary) + place, feature, weight FROM batch_numerics
