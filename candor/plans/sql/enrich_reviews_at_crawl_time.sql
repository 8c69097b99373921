WITH chosen AS (
    SELECT b.fetch_id, block_no, id, b.uid, p.fetch_id AS profile_fetch_id, profile
    FROM review_blocks b LEFT JOIN profile_values p ON p.uid = upper(b.uid)
    QUALIFY row_number() OVER (
        PARTITION BY b.fetch_id, block_no
        ORDER BY
            if(p.fetched_at >= b.fetched_at, p.fetched_at, NULL) NULLS LAST,
            if(p.fetched_at >= b.fetched_at, p.fetch_id, NULL),
            p.fetched_at DESC,
            p.fetch_id DESC
    ) = 1
)
SELECT chosen.* EXCLUDE (profile), unnest(coalesce(profile, nothing_shown)) FROM empty_profile, chosen
