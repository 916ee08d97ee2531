-- uses: local_plays
SELECT listener_id, played_at, track_id, track_name, played_at_local, played_date_local, hour_local
FROM local_plays
WHERE played_date_local BETWEEN DATE '2024-01-08' AND DATE '2024-01-21'
