-- uses: period_plays, play_genres
SELECT row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS position, genre, count(*) AS play_count
FROM period_plays JOIN play_genres USING (listener_id, played_at)
GROUP BY genre
QUALIFY position <= 10
