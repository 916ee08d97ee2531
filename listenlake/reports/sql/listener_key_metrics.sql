-- uses: local_plays
WITH days AS (
    SELECT listener_id, played_date_local AS day, count(*) AS plays,
           played_date_local - row_number() OVER (PARTITION BY listener_id ORDER BY played_date_local)::INT AS streak
    FROM local_plays GROUP BY listener_id, played_date_local
), calendar AS (
    SELECT listener_id, max(length) AS longest_streak_days, first(day ORDER BY plays DESC, day) AS busiest_date
    FROM (SELECT *, count(*) OVER (PARTITION BY listener_id, streak) AS length FROM days) GROUP BY ALL
)
SELECT listener_id, count(*) AS play_count, coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms,
       count(DISTINCT played_date_local) AS active_days, longest_streak_days, busiest_date,
       count(*) FILTER (explicit) / count(*) AS explicit_share, avg(popularity) AS mean_popularity
FROM local_plays JOIN calendar USING (listener_id) GROUP BY ALL
