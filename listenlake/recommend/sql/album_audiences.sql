-- uses: plays
SELECT album_id, count(DISTINCT listener_id) AS album_listeners
FROM plays WHERE album_id IS NOT NULL GROUP BY ALL
