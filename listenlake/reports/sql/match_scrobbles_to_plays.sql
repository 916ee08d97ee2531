-- uses: scrobble_links
SELECT listener_id, event_key, scrobbled_at, played_at, track_id,
       epoch_us(scrobbled_at) - epoch_us(played_at) AS offset_us
FROM raw_scrobbles LEFT JOIN scrobble_links USING (listener_id, event_key, scrobbled_at)
QUALIFY row_number() OVER (PARTITION BY listener_id, event_key ORDER BY abs(offset_us), played_at) = 1
