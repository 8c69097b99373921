-- The non-zero slots of each archive row's feature vector.
SELECT row_id, slot, term AS feature, term_count * idf AS weight
FROM archive_tokens JOIN archive_vocabulary USING (term)
WHERE idf <> 0
UNION ALL
SELECT row_id, (SELECT count(*) FROM archive_vocabulary) + place, feature, weight FROM archive_numerics
