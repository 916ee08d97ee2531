-- uses: identified_credits
SELECT listener_id, artist_id, count(*) AS artist_plays
FROM identified_credits GROUP BY ALL HAVING count(*) >= 3
