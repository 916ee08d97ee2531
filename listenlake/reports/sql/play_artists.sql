-- uses: plays
SELECT listener_id, played_at, generate_subscripts(artist_ids, 1)::INT AS position, track_id,
       unnest(artist_ids) AS artist_id, unnest(artist_names) AS artist_name
FROM plays
