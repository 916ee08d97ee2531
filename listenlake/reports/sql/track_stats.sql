-- uses: plays
SELECT track_id, track_name, artist_names, count(*) AS play_count,
       min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM plays GROUP BY ALL
