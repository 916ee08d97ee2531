-- uses: plays
SELECT listener_id, 'play' AS source, epoch_us(played_at)::VARCHAR AS source_key, played_at AS listened_at,
       track_id, track_name, artist_names[1] AS artist_name, album_name, NULL::INT AS ms_played
FROM plays
UNION ALL
SELECT listener_id, 'scrobble', event_key, scrobbled_at, NULL, track_name, artist_name, album_name, NULL
FROM raw_scrobbles
UNION ALL
SELECT listener_id, 'export', event_key, ended_at, if(track_uri LIKE 'music:track:%', track_uri[13:], NULL),
       track_name, artist_name, album_name, ms_played
FROM raw_export
