-- uses: local_plays, play_genres
WITH credits AS (
    SELECT listener_id, played_at, track_id, unnest(artist_names) AS name FROM local_plays),
bounds AS (
    SELECT listener_id, min(played_date_local) AS period_start, max(played_date_local) AS period_end
    FROM local_plays GROUP BY ALL),
summary AS (
    SELECT listener_id,
           [count(DISTINCT played_at), count(DISTINCT track_id), count(DISTINCT name)] AS figures
    FROM bounds LEFT JOIN credits USING (listener_id) GROUP BY ALL),
counts AS (
    SELECT listener_id, 'day' AS panel, played_date_local::VARCHAR AS label, count(*) AS value
    FROM local_plays GROUP BY ALL
    UNION ALL SELECT listener_id, 'hour', printf('%02d', hour_local), count(*)
    FROM local_plays GROUP BY ALL
    UNION ALL SELECT listener_id, 'track', track_name, count(*)
    FROM local_plays GROUP BY listener_id, track_name, artist_names
    UNION ALL SELECT listener_id, 'artist', name, count(*) FROM credits GROUP BY ALL
    UNION ALL SELECT listener_id, 'genre', genre, count(*) FROM play_genres GROUP BY ALL),
entries AS (
    SELECT listener_id, panel, label, value,
           row_number() OVER (PARTITION BY listener_id, panel
                              ORDER BY if(panel IN ('day', 'hour'), 0, -value), label) AS position
    FROM counts QUALIFY position <= 10 OR panel IN ('day', 'hour')
    UNION ALL SELECT listener_id, 'summary',
           unnest(['total_plays', 'unique_tracks', 'unique_artists']), unnest(figures),
           unnest([1, 2, 3])
    FROM summary)
SELECT listener_id, period_start, period_end, panel, position::INTEGER AS position, label, value
FROM bounds JOIN entries USING (listener_id)
