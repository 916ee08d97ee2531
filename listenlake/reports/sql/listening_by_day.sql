-- uses: local_plays
SELECT timezone_name, played_date_local, count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks,
       count(DISTINCT track_id) FILTER (explicit) AS explicit_track_plays
FROM local_plays GROUP BY ALL
