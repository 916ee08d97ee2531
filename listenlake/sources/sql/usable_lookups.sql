-- Lookups that gave an answer, with its tags in code-point order.
-- uses: match_artist_info
SELECT DISTINCT m.artist_id, lookup_id, m.artist_name, fetched_at, list_sort(genres) AS genres
FROM match_artist_info m JOIN artist_lookups USING (lookup_id)
WHERE genres IS NOT NULL
