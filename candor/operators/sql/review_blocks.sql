-- The review blocks of every distinct list fetch. Here the dot has to be told about line terminators.
WITH matched AS (
    SELECT
        fetch_id, location_id, business_id, page_offset, fetched_at, is_current,
        [
            block FOR block IN regexp_extract_all(
                page,
                replace(
                    '(<div id=review_(\d+).+?profile_(\w+).+?ui_bubble_rating bubble_(\d).+?'
                        || '<div class=entry><p class=partial_entry>(.+?)</p>)',
                    '.', '[^\r\x{85}\x{2028}\x{2029}]'
                ),
                ['whole', 'id', 'uid', 'rating', 'shown']
            )
            IF try_cast(block.id AS BIGINT) IS NOT NULL
        ] AS blocks
    FROM list_fetches
), dated AS (
    SELECT
        *,
        regexp_extract_all(
            block.whole,
            'ratingdate[^\r\x{85}\x{2028}\x{2029}]+?reviewed (\w+)[\s\v](\d+),[\s\v](\d+)',
            ['m', 'd', 'y']
        ) || regexp_extract_all(
            block.whole, 'ratingdate relativedate title=(\w+)[\s\v](\d+),[\s\v](\d+)>', ['m', 'd', 'y']
        ) AS dates,
        [x FOR x IN dates IF try_cast(x.d AS INT) >= 0 AND try_cast(x.y AS INT) >= 0][-1] AS written
    FROM (SELECT *, unnest(blocks) AS block, generate_subscripts(blocks, 1) AS place FROM matched)
)
SELECT
    fetch_id, location_id, business_id, page_offset, fetched_at, is_current,
    (place - 1)::INT AS block_no,
    block.id::BIGINT AS id,
    block.uid AS uid,
    block.rating::DOUBLE AS rating,
    coalesce(written.m, '') AS review_month,
    coalesce(written.d::INT, 0) AS review_day,
    coalesce(written.y::INT, 0) AS review_year,
    if(suffix(block.shown, '...'), '', block.shown) AS review,
    suffix(block.shown, '...') AS is_cut
FROM dated
