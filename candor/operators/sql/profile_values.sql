-- The eight values on every distinct profile fetch that landed.
WITH matched AS (
    SELECT
        *,
        regexp_extract(page, replace('level.+?(\d).+?contributor', '.', '[^\r\x{85}\x{2028}\x{2029}]'), 1) AS level,
        [
            [
                n FOR n IN regexp_extract_all(page, label || '[^\r\x{85}\x{2028}\x{2029}]+?\((\d+)\)', 1)::DOUBLE[]
                IF isfinite(n)
            ][1]
            FOR label IN ['excellent', 'very[\s\v]good', 'average', 'poor', 'terrible']
        ] AS counts
    FROM profile_fetches WHERE html IS NOT NULL
)
SELECT
    uid, fetch_id, fetched_at, is_current,
    {
        user_id: regexp_extract(page, 'href=/members/([\w-]+?)>', 1),
        member_year: coalesce(2016 - try_cast(regexp_extract(page, 'member since (\d{4})', 1) AS DOUBLE), 0),
        user_level: coalesce(try_cast(level AS DOUBLE), 0),
        excellent: coalesce(counts[1], 0),
        very_good: coalesce(counts[2], 0),
        average: coalesce(counts[3], 0),
        poor: coalesce(counts[4], 0),
        terrible: coalesce(counts[5], 0)
    } AS profile
FROM matched
