WITH pieces AS (
    SELECT business_id, page_offset, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT *, string_split(regexp_replace(page, '(<div id=review_\d)', chr(10) || '\1', 'g'), chr(10))[2:] AS parts
        FROM list_fetches WHERE is_current
    )
), numbered AS (
    SELECT
        *,
        try_cast(regexp_extract(piece, '\d+') AS BIGINT) AS id,
        count(id) OVER (PARTITION BY business_id, page_offset ORDER BY place)::INT - 1 AS card_no
    FROM pieces
), cards AS (
    SELECT business_id, page_offset, card_no, max(id) AS id, string_agg(piece, '' ORDER BY place) AS card
    FROM numbered WHERE card_no >= 0
    GROUP BY ALL
)
SELECT
    business_id, page_offset, card_no, id,
    regexp_extract_all(card, 'profile_(\w+)', 1)[1] AS uid,
    regexp_extract_all(card, 'ui_bubble_rating bubble_(\d)', 1)[1]::DOUBLE AS rating,
    regexp_extract_all(
        card, '<div class=entry><p class=partial_entry>([^\r\x{85}\x{2028}\x{2029}]*?)</p>', 1
    )[1] AS review,
    uid IS NOT NULL AND rating IS NOT NULL AND review IS NOT NULL AS is_complete
FROM cards
