-- uses: play_artists
SELECT artist_name, count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks,
       min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM play_artists GROUP BY ALL
