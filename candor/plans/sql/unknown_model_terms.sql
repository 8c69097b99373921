SELECT
    term,
    sum(term_count)::BIGINT AS total_count,
    count(*) AS doc_count,
    count(*) / (SELECT count(*) FROM review_archive) AS doc_share
FROM archive_tokens ANTI JOIN model_terms USING (term)
GROUP BY term
