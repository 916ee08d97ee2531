-- Each play with each of its distinct artist ids.
-- uses: plays
SELECT listener_id, played_at, track_id, album_id, unnest(list_distinct(artist_ids)) AS artist_id
FROM plays
