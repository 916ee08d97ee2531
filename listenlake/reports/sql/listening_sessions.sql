-- uses: plays
WITH gaps AS (
    SELECT *, epoch_us(played_at) - lag(epoch_us(played_at)) OVER (PARTITION BY listener_id ORDER BY played_at) AS gap
    FROM plays
), numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 1800000000) OVER (PARTITION BY listener_id ORDER BY played_at)
              AS session_number
    FROM gaps
)
SELECT listener_id, session_number, min(played_at) AS first_played_at, max(played_at) AS last_played_at,
       count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms
FROM numbered GROUP BY ALL
