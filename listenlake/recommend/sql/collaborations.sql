-- Every ordered pair of artists on one play, including each artist with itself.
-- uses: identified_credits
SELECT DISTINCT a.artist_id, b.artist_id AS partner
FROM identified_credits a JOIN identified_credits b USING (listener_id, played_at)
