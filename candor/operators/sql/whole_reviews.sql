-- Every review block with its full text and its author's current profile values.
SELECT
    b.* REPLACE (if(b.is_cut, coalesce(d.detail_text, ''), b.review) AS review),
    d.fetch_id IS NOT NULL AS has_detail,
    p.fetch_id IS NOT NULL AS has_profile,
    unnest(coalesce(p.profile, nothing_shown))
FROM empty_profile, review_blocks b
LEFT JOIN detail_texts d ON d.is_current AND d.review_id = b.id
LEFT JOIN profile_values p ON p.is_current AND p.uid = upper(b.uid)
