-- uses: plays, favourite_artists, album_audiences
WITH candidates AS (
    SELECT * FROM favourite_artists
    JOIN (SELECT DISTINCT artist_ids[1] AS artist_id, album_id FROM plays) USING (artist_id)
    JOIN album_audiences USING (album_id)
    ANTI JOIN plays USING (listener_id, album_id)
    QUALIFY row_number() OVER (PARTITION BY listener_id, album_id ORDER BY artist_plays DESC, artist_id) = 1
)
SELECT listener_id,
       row_number() OVER (PARTITION BY listener_id ORDER BY artist_plays DESC, album_listeners DESC, album_id)::INT
           AS position,
       album_id, artist_id, artist_plays, album_listeners
FROM candidates QUALIFY position <= 10
