-- uses: local_plays
WITH periods AS (
    SELECT listener_id, grain, date_trunc(grain, played_date_local)::DATE AS period_start,
           count(*) AS play_count, count(DISTINCT track_id) AS unique_tracks
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM local_plays) GROUP BY ALL
)
SELECT p.*, p.play_count - coalesce(earlier.play_count, 0) AS play_change
FROM periods p LEFT JOIN periods earlier
  ON earlier.listener_id = p.listener_id AND earlier.grain = p.grain
 AND earlier.period_start = p.period_start - ('1 ' || p.grain)::INTERVAL
