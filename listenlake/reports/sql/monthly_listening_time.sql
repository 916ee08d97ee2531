WITH per_artist AS (
    SELECT listener_id, date_trunc('month', timezone('UTC', ended_at))::DATE AS month_start, artist_name,
           count(*) AS listens, sum(ms_played) AS ms
    FROM raw_export WHERE ms_played >= 0 GROUP BY ALL
)
SELECT listener_id, month_start, sum(listens)::BIGINT AS listen_count, sum(ms)::BIGINT AS total_ms,
       (sum(sum(ms)) OVER (PARTITION BY listener_id ORDER BY month_start))::BIGINT AS running_ms,
       first(artist_name ORDER BY ms DESC, artist_name) AS top_artist, max(ms)::BIGINT AS top_artist_ms
FROM per_artist GROUP BY listener_id, month_start
