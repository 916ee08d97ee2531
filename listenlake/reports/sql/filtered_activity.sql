-- uses: period_plays, play_genres
SELECT filter_name, played_date_local, count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks,
       count(DISTINCT listener_id) AS listener_count
FROM (
    SELECT 'artist' AS filter_name, * FROM period_plays WHERE list_contains(artist_names, 'Vorlum Tevquin')
    UNION ALL
    SELECT 'genre', period_plays.* FROM period_plays JOIN play_genres USING (listener_id, played_at)
    WHERE genre = 'driftrock'
)
GROUP BY ALL
