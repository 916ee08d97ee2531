-- uses: track_stats, artist_stats, listening_by_hour
SELECT 'analytics_top_tracks' AS view_name,
       row_number() OVER (ORDER BY play_count DESC, track_name)::INT AS position,
       track_name AS label, NULL::SMALLINT AS hour_local, play_count, NULL::BIGINT AS unique_tracks
FROM track_stats QUALIFY position <= 20
UNION ALL
SELECT 'analytics_top_artists', row_number() OVER (ORDER BY play_count DESC, artist_name)::INT AS position,
       artist_name, NULL, play_count, unique_tracks
FROM artist_stats QUALIFY position <= 20
UNION ALL
SELECT 'analytics_listening_by_hour', row_number() OVER (ORDER BY hour_local, timezone_name)::INT,
       timezone_name, hour_local, play_count, unique_tracks
FROM listening_by_hour
