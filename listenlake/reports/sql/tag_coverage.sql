-- uses: plays, identified_credits
WITH states AS (
    SELECT listener_id, played_at, artist_id,
           CASE WHEN artist_id IN (SELECT artist_id FROM artist_genres) THEN 'tagged'
                WHEN artist_id IN (SELECT artist_id FROM artists WHERE tags_fetched_at IS NOT NULL) THEN 'untagged'
                ELSE 'pending'
           END AS state
    FROM identified_credits
)
SELECT listener_id, count(DISTINCT artist_id) FILTER (state = 'tagged') AS tagged_artists,
       count(DISTINCT artist_id) FILTER (state = 'untagged') AS untagged_artists,
       count(DISTINCT artist_id) FILTER (state = 'pending') AS pending_artists,
       count(DISTINCT played_at) AS play_count,
       count(DISTINCT played_at) FILTER (state = 'tagged') / play_count AS tagged_share
FROM plays LEFT JOIN states USING (listener_id, played_at) GROUP BY listener_id
