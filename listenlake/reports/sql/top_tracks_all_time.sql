-- uses: plays
SELECT listener_id,
       row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, track_name, artist_names)::INT AS position,
       track_name, artist_names, count(*) AS play_count
FROM plays GROUP BY listener_id, track_name, artist_names
QUALIFY position <= 20
