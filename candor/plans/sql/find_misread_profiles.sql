WITH readings AS (
    SELECT
        uid, fetch_id,
        regexp_replace(page, '<[^>]*>', ' ', 'g') AS visible,
        unnest(['user_level', 'excellent', 'very_good', 'average', 'poor', 'terrible']) AS value_name,
        unnest([
            profile.user_level, profile.excellent, profile.very_good, profile.average, profile.poor, profile.terrible
        ]) AS extracted,
        if(
            value_name = 'user_level',
            'level *(\d+) *contributor',
            replace(value_name, '_', ' ') || ' *\((\d[\d,]*)\)'
        ) AS pattern
    FROM profile_values JOIN profile_fetches USING (uid, fetch_id, is_current)
    WHERE is_current
), numbers AS (
    SELECT
        *,
        try_cast(
            replace(regexp_extract(visible, '(?:^|\W)' || replace(pattern, ' ', '[\s\v]'), 1), ',', '') AS DOUBLE
        ) AS number
    FROM readings
)
SELECT uid, fetch_id, value_name, extracted, if(isfinite(number), number, NULL) AS shown
FROM numbers
WHERE extracted <> coalesce(shown, 0)
