-- uses: plays, play_genres
SELECT listener_id, played_at, coalesce(string_agg(genre, ', ' ORDER BY genre), '—') AS genres
FROM plays LEFT JOIN play_genres USING (listener_id, played_at) GROUP BY ALL
