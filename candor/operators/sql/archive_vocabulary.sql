SELECT
    term,
    row_number() OVER (ORDER BY sum(term_count) DESC, term) - 1 AS slot,
    sum(term_count)::BIGINT AS total_count,
    count(*) AS doc_count,
    ln(((SELECT count(*) FROM review_archive) + 1) / (count(*) + 1)) AS idf
FROM archive_tokens
GROUP BY term
QUALIFY slot < 262144
