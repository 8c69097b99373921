SELECT url_path, kind, count(DISTINCT id) AS waiting_reviews
FROM (
    SELECT '/ShowUserReviews-g' || location_id || '-d' || business_id || '-r' || id AS url_path, 'detail' AS kind, id
    FROM whole_reviews WHERE is_current AND is_cut AND NOT has_detail
    UNION ALL
    SELECT '/MemberOverlay?uid=' || upper(uid), 'profile', id
    FROM whole_reviews WHERE is_current AND NOT has_profile
)
GROUP BY ALL
