WITH ordered AS (
    SELECT *, lag(played_at) OVER (PARTITION BY listener_id ORDER BY played_at) AS previous FROM raw_plays
), polls AS (
    SELECT listener_id, ingested_at, count(*) AS stored_plays, count(*) >= 50 AS is_full,
           first(previous ORDER BY played_at) AS gap_start, min(played_at) AS gap_end
    FROM ordered GROUP BY ALL
)
SELECT polls.*, count(*) FILTER (
           epoch_us(gap_end) - epoch_us(scrobbled_at) > 60000000
           AND (gap_start IS NULL OR epoch_us(scrobbled_at) - epoch_us(gap_start) > 60000000)
       ) AS scrobbles_in_gap
FROM polls LEFT JOIN raw_scrobbles USING (listener_id) GROUP BY ALL
