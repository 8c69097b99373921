SELECT
    row_id, id,
    len(words)::INT AS word_count,
    [word FOR word IN words IF NOT list_contains(unwanted, word)] AS tokens
FROM
    (SELECT *, coalesce(regexp_extract_all(lower(review), '[a-z'']+'), []) AS words FROM review_archive),
    (SELECT coalesce(list(term), []) AS unwanted FROM stop_list)
