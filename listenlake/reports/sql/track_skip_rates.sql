SELECT artist_name, track_name, count(*) AS listen_count, count(DISTINCT listener_id) AS listener_count,
       count(*) FILTER (ms_played >= 0) AS timed_count,
       count(*) FILTER (ms_played BETWEEN 0 AND 29999) AS skip_count,
       coalesce(sum(ms_played) FILTER (ms_played >= 0), 0)::BIGINT AS total_ms,
       skip_count / nullif(timed_count, 0) AS skip_rate
FROM raw_export GROUP BY artist_name, track_name
