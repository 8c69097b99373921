-- How often each word occurs in each archive row, stop words included.
SELECT row_id, term, count(*)::INT AS term_count
FROM (SELECT row_id, unnest(regexp_extract_all(lower(review), '[a-z'']+')) AS term FROM review_archive)
GROUP BY ALL
