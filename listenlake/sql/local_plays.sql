-- Plays in their listener's own zone.
-- uses: plays
WITH zones AS MATERIALIZED (
    SELECT listener_id, timezone_name FROM listeners
    WHERE timezone_name IN (SELECT name FROM pg_timezone_names())
)
SELECT *, timezone(timezone_name, played_at) AS played_at_local,
       played_at_local::DATE AS played_date_local, hour(played_at_local)::SMALLINT AS hour_local
FROM plays JOIN zones USING (listener_id)
