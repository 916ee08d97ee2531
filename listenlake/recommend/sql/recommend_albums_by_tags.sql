-- uses: plays, play_genres, album_audiences
WITH main_genres AS (
    SELECT listener_id, genre FROM play_genres GROUP BY listener_id, genre
    QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, genre) = 1
), album_genres AS (
    SELECT DISTINCT album_id, genre FROM plays JOIN play_genres USING (listener_id, played_at)
)
SELECT listener_id,
       row_number() OVER (PARTITION BY listener_id ORDER BY album_listeners DESC, album_id)::INT AS position,
       album_id, genre, album_listeners
FROM main_genres JOIN album_genres USING (genre) JOIN album_audiences USING (album_id)
ANTI JOIN plays USING (listener_id, album_id)
QUALIFY position <= 10
