-- uses: identified_credits, new_play_items, flatten_play_payloads, pending_artists, usable_lookups
WITH new_credits AS (
    SELECT listener_id, played_at, credit ->> '$.id' AS artist_id, credit ->> '$.name' AS artist_name
    FROM (SELECT *, unnest(json_extract(item, '$.track.artists[*]')) AS credit FROM new_play_items)
), pending AS (
    SELECT * FROM pending_artists
    UNION
    SELECT artist_id, artist_name FROM new_credits
    WHERE artist_id NOT IN (SELECT artist_id FROM artists WHERE tags_fetched_at IS NOT NULL)
), answers AS (
    SELECT * FROM usable_lookups SEMI JOIN pending USING (artist_id, artist_name)
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY artist_name DESC, fetched_at DESC, lookup_id DESC) = 1
), tags AS (
    SELECT * FROM artist_genres ANTI JOIN answers USING (artist_id)
    UNION ALL
    SELECT artist_id, unnest(genres) FROM answers
), mart_credits AS (
    SELECT listener_id, played_at, artist_id, false AS is_new FROM identified_credits
    UNION ALL
    SELECT listener_id, played_at, artist_id, true
    FROM new_credits JOIN flatten_play_payloads USING (listener_id, played_at)
    WHERE reject_reason IS NULL
)
SELECT genre, count(*) AS play_count, count(*) FILTER (is_new) AS new_play_count
FROM (SELECT DISTINCT listener_id, played_at, is_new, genre FROM mart_credits JOIN tags USING (artist_id))
GROUP BY genre
