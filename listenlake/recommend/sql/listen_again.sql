-- uses: plays, identified_credits
WITH items AS (
    SELECT listener_id, played_at, 'track' AS kind, track_id AS item_id FROM plays WHERE track_id IS NOT NULL
    UNION ALL
    SELECT listener_id, played_at, 'artist', artist_id FROM identified_credits
), latest AS (
    SELECT listener_id, max(played_at) AS latest_at FROM plays GROUP BY ALL
), figures AS (
    SELECT listener_id, kind, item_id, count(*) AS play_count, max(played_at) AS last_played_at,
           ((epoch_us(max(latest_at)) - epoch_us(max(played_at))) // 86400000000)::INT AS days_since
    FROM items JOIN latest USING (listener_id) GROUP BY ALL
)
SELECT listener_id, kind,
       row_number() OVER (PARTITION BY listener_id, kind ORDER BY play_count DESC, last_played_at, item_id)::INT
           AS position,
       item_id, play_count, last_played_at, days_since
FROM figures WHERE play_count >= 3 AND days_since >= 30
QUALIFY position <= 10
