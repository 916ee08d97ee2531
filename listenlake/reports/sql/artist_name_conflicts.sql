WITH pairs AS (
    SELECT credit.id AS artist_id, credit.name AS artist_name,
           count(DISTINCT (listener_id, played_at)) AS play_count
    FROM (SELECT listener_id, played_at, unnest(track.artists) AS credit FROM raw_plays)
    WHERE credit.id IS NOT NULL AND credit.name IS NOT NULL GROUP BY ALL
)
SELECT artist_id, artist_name, count(*) OVER (PARTITION BY artist_id) AS names_of_id,
       count(DISTINCT artist_id) OVER (PARTITION BY (artist_name)${folded}) AS ids_of_name, play_count
FROM pairs QUALIFY names_of_id > 1 OR ids_of_name > 1
