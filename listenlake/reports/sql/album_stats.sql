-- uses: plays
SELECT album_id, first(album_name ORDER BY played_at DESC, listener_id) AS album_name,
       nullif(try_cast(regexp_extract(
           first(album_release_date ORDER BY played_at DESC, listener_id), '^\d{4}') AS INT), 0) AS release_year,
       count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks,
       count(DISTINCT listener_id) AS listener_count, coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms,
       min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM plays WHERE album_id IS NOT NULL GROUP BY album_id
