WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS size FROM (SELECT DISTINCT * FROM artist_genres)
), pairs AS (
    SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*)::INT AS shared_tags,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.genre = b.genre AND a.artist_id != b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.size, b.size
)
SELECT artist_id,
       row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, similar_artist_id)::INT AS position,
       similar_artist_id, shared_tags, similarity
FROM pairs WHERE similarity >= 0.5 QUALIFY position <= 10
