-- uses: good_play_items, good_scrobble_items
WITH items AS (
    SELECT 'recently_played' AS stream_name, page_id, position, listener_id, played_at AS event_at,
           1000 AS unit
    FROM good_play_items
    UNION ALL
    SELECT 'scrobbles', page_id, position, listener_id, scrobbled_at, 1000000
    FROM good_scrobble_items WHERE uts IS NOT NULL
)
SELECT stream_name, page_id, position, listener_id, event_at,
       if(played_at IS NULL, NULL, make_timestamptz(greatest(epoch_us(played_at) // unit - 1, 0) * unit)) AS since
FROM items LEFT JOIN load_cursors USING (listener_id, stream_name)
WHERE since IS NULL OR event_at >= since
