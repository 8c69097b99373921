SELECT
    term,
    sum(term_count)::BIGINT AS total_count,
    count(*) AS doc_count,
    ln(((SELECT count(*) FROM newest_rows) + 1) / (count(*) + 1)) AS idf
FROM archive_tokens SEMI JOIN newest_rows USING (row_id)
GROUP BY term
