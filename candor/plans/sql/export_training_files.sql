SELECT
    id, review_day, review_year,
    nullif(regexp_replace(COLUMNS(['uid', 'review_month', 'review', 'user_id']), '[\t\r\n]', ' ', 'g'), ''),
    [x FOR x IN [
        COLUMNS(['rating', 'member_year', 'user_level', 'excellent', 'very_good', 'average', 'poor', 'terrible'])
    ] IF isfinite(x)][1]
FROM newest_rows
WHERE is_training
