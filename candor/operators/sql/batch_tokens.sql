SELECT document, term, count(*) AS term_count
FROM (SELECT document, unnest(regexp_extract_all(lower(review), '[a-z'']+')) AS term FROM batch_documents)
ANTI JOIN stop_list USING (term)
GROUP BY ALL
