SELECT DISTINCT credit.id AS artist_id, credit.name AS artist_name
FROM (SELECT unnest(track.artists) AS credit FROM raw_plays)
WHERE credit.id IS NOT NULL
  AND credit.id NOT IN (SELECT artist_id FROM artists WHERE tags_fetched_at IS NOT NULL)
