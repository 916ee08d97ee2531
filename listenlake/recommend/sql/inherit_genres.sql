-- uses: collaborations
WITH RECURSIVE nearest(artist_id, hops, source_artist_id) USING KEY (artist_id) AS (
    SELECT DISTINCT artist_id, 0, artist_id FROM artist_genres
    UNION ALL
    SELECT partner, min(hops) + 1, min(source_artist_id)
    FROM nearest JOIN collaborations USING (artist_id)
    WHERE partner NOT IN (SELECT artist_id FROM recurring.nearest)
    GROUP BY partner
)
SELECT artist_id, hops, source_artist_id,
       coalesce((SELECT list(DISTINCT genre ORDER BY genre) FROM artist_genres g WHERE g.artist_id = source_artist_id), [])
           AS genres
FROM (SELECT artist_id FROM collaborations EXCEPT SELECT artist_id FROM artist_genres)
LEFT JOIN nearest USING (artist_id)
