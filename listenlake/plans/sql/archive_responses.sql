SELECT DISTINCT source, page_id, listener_id, fetched_at, timezone('UTC', fetched_at)::DATE AS fetch_date,
       page, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM (
    SELECT 'recently_played' AS source, * FROM play_pages
    UNION ALL BY NAME
    SELECT 'scrobbles' AS source, * FROM scrobble_pages
)
