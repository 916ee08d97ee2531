-- uses: normalize_scrobbles
SELECT listener_id, event_key, scrobbled_at, artist_name, track_name, album_name
FROM normalize_scrobbles ANTI JOIN raw_scrobbles USING (listener_id, event_key)
QUALIFY row_number() OVER (PARTITION BY listener_id, event_key ORDER BY fetched_at, page_id, position) = 1
