-- uses: play_genres
SELECT genre, count(*) AS play_count FROM play_genres GROUP BY ALL
