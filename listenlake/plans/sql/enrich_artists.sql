-- uses: pending_artists, usable_lookups
WITH answers AS (
    SELECT *, TIMESTAMPTZ '2024-05-01 00:00:00Z' AS run_time
    FROM usable_lookups SEMI JOIN pending_artists USING (artist_id, artist_name)
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY artist_name DESC, fetched_at DESC, lookup_id DESC) = 1
), old_tags AS (SELECT artist_id, list(DISTINCT genre ORDER BY genre) AS genres FROM artist_genres GROUP BY ALL)
SELECT artist_id, coalesce(answers.artist_name, artists.artist_name) AS artist_name, artist_url, popularity,
       coalesce(run_time, genres_fetched_at) AS genres_fetched_at, registry_id, registry_fetched_at,
       coalesce(run_time, tags_fetched_at) AS tags_fetched_at,
       coalesce(answers.genres, old_tags.genres, []) AS genres
FROM artists FULL JOIN answers USING (artist_id) LEFT JOIN old_tags USING (artist_id)
