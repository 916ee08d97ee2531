-- uses: local_plays, play_genres
WITH shown AS (
    SELECT * FROM local_plays WHERE played_date_local BETWEEN DATE '2024-01-08' AND DATE '2024-01-21'
), credits AS (
    SELECT listener_id, played_at, track_id, unnest(artist_names) AS name FROM shown
), counted AS (
    SELECT listener_id, 'track' AS kind, track_name AS name, count(*) AS plays
    FROM shown GROUP BY listener_id, track_name, artist_names
    UNION ALL
    SELECT listener_id, 'artist', name, count(*) FROM credits GROUP BY listener_id, name
    UNION ALL
    SELECT listener_id, 'genre', genre, count(*)
    FROM shown JOIN play_genres USING (listener_id, played_at) GROUP BY listener_id, genre
), lists AS (
    SELECT listener_id,
           list(name ORDER BY plays DESC, name) FILTER (kind = 'track') AS track_list,
           list(name ORDER BY plays DESC, name) FILTER (kind = 'artist') AS artist_list,
           list(name ORDER BY plays DESC, name) FILTER (kind = 'genre') AS genre_list
    FROM counted GROUP BY listener_id
), figures AS (
    SELECT listener_id, count(DISTINCT played_at) AS plays, count(DISTINCT track_id) AS tracks,
           count(DISTINCT name) AS names
    FROM credits GROUP BY listener_id
), bounds AS (
    SELECT listener_id, min(played_date_local) AS first_play_date, max(played_date_local) AS last_play_date
    FROM local_plays GROUP BY listener_id
)
SELECT bounds.*, coalesce(plays, 0) AS total_plays, coalesce(tracks, 0) AS unique_tracks,
       coalesce(names, 0) AS unique_artists, coalesce(track_list[:10], []) AS top_tracks,
       coalesce(artist_list[:10], []) AS top_artists, coalesce(genre_list[:10], []) AS top_genres
FROM bounds LEFT JOIN figures USING (listener_id) LEFT JOIN lists USING (listener_id)
