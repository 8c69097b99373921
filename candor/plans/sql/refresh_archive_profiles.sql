WITH fresh AS (
    SELECT row_id, id, true AS refreshed, unnest(profile)
    FROM review_archive a JOIN profile_values p ON p.uid = upper(a.uid)
    WHERE is_current AND fetched_at > loaded_at AND profile <> (SELECT nothing_shown FROM empty_profile)
)
SELECT * FROM fresh
UNION ALL
SELECT row_id, id, false, user_id, member_year, user_level, excellent, very_good, average, poor, terrible
FROM review_archive ANTI JOIN fresh USING (row_id)
