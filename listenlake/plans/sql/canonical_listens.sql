-- uses: keyed_events
WITH named AS (
    SELECT * REPLACE (coalesce(artist_key, '') AS artist_key) FROM keyed_events
), gaps AS (
    SELECT *, epoch_us(listened_at) - lag(epoch_us(listened_at))
              OVER (PARTITION BY listener_id, track_key, artist_key ORDER BY listened_at) AS gap
    FROM named
), numbered AS (
    SELECT *, count(*) FILTER (gap > 60000000)
              OVER (PARTITION BY listener_id, track_key, artist_key ORDER BY listened_at) AS listen_number
    FROM gaps
)
SELECT listener_id, track_key, artist_key, min(listened_at) AS listened_at,
       count(*) FILTER (source = 'play') AS play_events,
       count(*) FILTER (source = 'scrobble') AS scrobble_events,
       count(*) FILTER (source = 'export') AS export_events,
       min(track_id) FILTER (source = 'play') AS track_id, max(ms_played) AS ms_played
FROM numbered
GROUP BY listener_id, track_key, artist_key, listen_number
