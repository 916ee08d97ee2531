-- uses: identified_credits
SELECT DISTINCT listener_id, played_at, genre FROM identified_credits JOIN artist_genres USING (artist_id)
