WITH openers AS (
    SELECT * FROM profile_values
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY uid ORDER BY fetched_at, fetch_id)
)
SELECT
    uid,
    row_number() OVER w::INT - 1 AS version_no,
    fetch_id,
    fetched_at AS valid_from,
    lead(fetched_at) OVER w AS valid_to,
    profile.*
FROM openers
WINDOW w AS (PARTITION BY uid ORDER BY fetched_at, fetch_id)
