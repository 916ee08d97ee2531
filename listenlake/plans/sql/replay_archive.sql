-- uses: good_play_items
SELECT listener_id, played_at, item ->> '$.track.id' AS track_id, page_id
FROM good_play_items
QUALIFY row_number() OVER (PARTITION BY listener_id, played_at ORDER BY fetched_at, page_id, position) = 1
