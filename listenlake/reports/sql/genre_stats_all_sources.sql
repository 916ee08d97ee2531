-- uses: plays, canonical_listens
WITH evidence AS (
    SELECT (track_name)${stripped}${folded} AS track_key, (artist_names[1])${stripped}${folded} AS artist_key,
           track_id, artist_ids[1] AS artist_id, count(*) AS plays
    FROM plays WHERE track_id IS NOT NULL AND artist_ids[1] IS NOT NULL GROUP BY ALL
), usual AS (
    SELECT track_key, artist_key, first(artist_id ORDER BY plays DESC, track_id, artist_id) AS artist_id
    FROM evidence GROUP BY ALL
)
SELECT genre, count(*) AS listen_count, count(*) FILTER (play_events = 0) AS missed_by_plays
FROM canonical_listens
JOIN usual USING (track_key, artist_key)
JOIN (SELECT DISTINCT * FROM artist_genres) USING (artist_id)
GROUP BY genre
