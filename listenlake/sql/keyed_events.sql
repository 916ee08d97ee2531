-- Staged events with the names by which they are matched.
-- uses: staged_listens
SELECT *, (track_name)${stripped}${folded} AS track_key,
       (artist_name)${stripped}${folded} AS artist_key
FROM staged_listens
