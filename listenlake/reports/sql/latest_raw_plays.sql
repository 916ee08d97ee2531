SELECT row_number() OVER (ORDER BY played_at DESC, listener_id)::INT AS position, listener_id, played_at,
       track.name AS track_name, track.artists[1].name AS artist_name
FROM raw_plays QUALIFY position <= 20
