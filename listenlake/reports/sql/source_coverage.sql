WITH dated AS (
    SELECT listener_id, 'play' AS source, timezone('UTC', played_at)::DATE AS day FROM raw_plays
    UNION ALL SELECT listener_id, 'scrobble', timezone('UTC', scrobbled_at)::DATE FROM raw_scrobbles
    UNION ALL SELECT listener_id, 'export', timezone('UTC', ended_at)::DATE FROM raw_export
)
SELECT listener_id, date_trunc('month', day)::DATE AS month_start,
       count(*) FILTER (source = 'play') AS play_count, count(*) FILTER (source = 'scrobble') AS scrobble_count,
       count(*) FILTER (source = 'export') AS export_count, count(DISTINCT day) AS active_days,
       count(DISTINCT day) - count(DISTINCT day) FILTER (source = 'play') AS days_without_plays
FROM dated GROUP BY ALL
