-- The plays of the default period in the default zone.
-- uses: plays
SELECT *, timezone('Asia/Novosibirsk', played_at) AS played_at_local,
       played_at_local::DATE AS played_date_local, hour(played_at_local)::SMALLINT AS hour_local
FROM plays
WHERE played_date_local BETWEEN DATE '2024-01-08' AND DATE '2024-01-21'
