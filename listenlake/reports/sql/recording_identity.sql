-- uses: plays
WITH RECURSIVE signatures AS (
    SELECT DISTINCT track_id, nullif((track_name)${stripped}${folded}, '') AS title, artist_ids[1] AS artist_id
    FROM plays WHERE track_id IS NOT NULL
), links AS (
    SELECT a.track_id, b.track_id AS other FROM signatures a JOIN signatures b USING (title, artist_id)
), reach(track_id, other) AS (
    SELECT track_id, track_id FROM signatures
    UNION
    SELECT reach.track_id, links.other FROM reach JOIN links ON links.track_id = reach.other
), recordings AS (SELECT track_id, min(other) AS recording_id FROM reach GROUP BY ALL)
SELECT track_id, recording_id, count(*) OVER (PARTITION BY recording_id) AS track_count,
       (sum(count(*)) OVER (PARTITION BY recording_id))::BIGINT AS recording_plays
FROM recordings JOIN plays USING (track_id) GROUP BY track_id, recording_id
