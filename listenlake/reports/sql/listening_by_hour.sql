-- uses: local_plays
SELECT timezone_name, hour_local, count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks
FROM local_plays GROUP BY ALL
