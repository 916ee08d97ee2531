-- uses: identified_credits, favourite_artists, similar_artists
WITH offered AS (
    SELECT listener_id, similar_artist_id AS artist_id, f.artist_id AS because_artist_id,
           artist_plays AS because_plays, similarity
    FROM favourite_artists f JOIN similar_artists USING (artist_id)
), candidates AS (
    SELECT * FROM offered ANTI JOIN identified_credits USING (listener_id, artist_id)
    QUALIFY row_number() OVER (
        PARTITION BY listener_id, artist_id ORDER BY similarity DESC, because_plays DESC, because_artist_id) = 1
)
SELECT listener_id,
       row_number() OVER (PARTITION BY listener_id ORDER BY similarity DESC, because_plays DESC, artist_id)::INT
           AS position,
       artist_id, because_artist_id, because_plays, similarity,
       (SELECT list(DISTINCT genre ORDER BY genre) FROM artist_genres a JOIN artist_genres b USING (genre)
        WHERE a.artist_id = c.artist_id AND b.artist_id = c.because_artist_id) AS shared_tags
FROM candidates c QUALIFY position <= 10
