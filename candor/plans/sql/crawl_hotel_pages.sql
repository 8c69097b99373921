WITH answers AS (
    SELECT url_path, html AS answer FROM site_pages
    QUALIFY row_number() OVER (PARTITION BY url_path ORDER BY copy_id DESC) = 1
), kept_lists AS (
    SELECT business_id, page_offset, html AS kept FROM list_fetches WHERE is_current
), hotels AS (
    SELECT DISTINCT
        business_id, 0 AS page_offset,
        '-g' || location_id || '-d' || business_id AS hotel, '/Hotel_Review' || hotel AS url_path
    FROM valid_requests
), announced AS (
    SELECT business_id, hotel, unnest(generate_series(0, coalesce(links[-1], 0), 10)) AS page_offset
    FROM (
        SELECT business_id, hotel, [
            link::INT FOR link IN regexp_extract_all(coalesce(kept, answer), 'data-offset="(\d+)"', 1)
            IF try_cast(link AS INT) >= 0
        ] AS links
        FROM hotels LEFT JOIN kept_lists USING (business_id, page_offset) LEFT JOIN answers USING (url_path)
    )
), lists AS (
    SELECT hotel, '/Hotel_Review' || hotel || if(page_offset = 0, '', '-or' || page_offset) AS url_path, kept
    FROM announced LEFT JOIN kept_lists USING (business_id, page_offset)
), blocks AS (
    SELECT
        hotel, try_cast(block.id AS BIGINT) AS review_id, upper(block.uid) AS uid, suffix(block.shown, '...') AS is_cut
    FROM (
        SELECT hotel, unnest(regexp_extract_all(
            lower(replace(replace(coalesce(kept, answer), chr(10), ''), '"', '')),
            replace(
                '<div id=review_(\d+).+?profile_(\w+).+?ui_bubble_rating bubble_\d.+?'
                    || '<div class=entry><p class=partial_entry>(.+?)</p>',
                '.', '[^\r\x{85}\x{2028}\x{2029}]'
            ),
            ['id', 'uid', 'shown']
        )) AS block
        FROM lists LEFT JOIN answers USING (url_path)
    )
    WHERE review_id IS NOT NULL
), needed AS (
    SELECT url_path, 'list' AS kind, kept FROM lists
    UNION
    SELECT '/ShowUserReviews' || hotel || '-r' || review_id, 'detail', html
    FROM blocks LEFT JOIN (FROM detail_fetches WHERE is_current) USING (review_id) WHERE is_cut
    UNION
    SELECT '/MemberOverlay?uid=' || uid, 'profile', html
    FROM blocks LEFT JOIN (FROM profile_fetches WHERE is_current) USING (uid)
)
SELECT
    url_path, kind,
    CASE WHEN kept IS NOT NULL THEN 'kept' WHEN answer IS NOT NULL THEN 'fetched' ELSE 'failed' END AS outcome,
    coalesce(kept, answer) AS html
FROM needed LEFT JOIN answers USING (url_path)
