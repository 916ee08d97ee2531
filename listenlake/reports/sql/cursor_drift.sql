WITH newest AS (
    SELECT listener_id, 'recently_played' AS stream_name, max(played_at) AS newest_stored_at
    FROM raw_plays GROUP BY listener_id
    UNION ALL SELECT listener_id, 'scrobbles', max(scrobbled_at) FROM raw_scrobbles GROUP BY listener_id
)
SELECT listener_id, stream_name, played_at AS cursor_at, newest_stored_at,
       CASE WHEN played_at < newest_stored_at THEN 'behind' WHEN played_at = newest_stored_at THEN 'current'
            WHEN played_at > newest_stored_at THEN 'ahead' WHEN played_at IS NULL THEN 'missing'
            ELSE 'no_events'
       END AS state
FROM load_cursors FULL JOIN newest USING (listener_id, stream_name)
WHERE stream_name IN ('recently_played', 'scrobbles')
