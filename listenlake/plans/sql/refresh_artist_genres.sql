-- uses: deciding_lookups
WITH refreshed AS (
    SELECT * FROM artist_genres ANTI JOIN deciding_lookups USING (artist_id)
    UNION ALL
    SELECT artist_id, unnest(genres) FROM deciding_lookups
)
SELECT *, 'added' AS change FROM (FROM refreshed EXCEPT FROM artist_genres)
UNION ALL SELECT *, 'removed' FROM (FROM artist_genres EXCEPT FROM refreshed)
UNION ALL SELECT *, 'kept' FROM (FROM artist_genres INTERSECT FROM refreshed)
