-- uses: collaborations
WITH RECURSIVE reach(artist_id, origin) AS (
    SELECT artist_id, artist_id FROM collaborations GROUP BY artist_id HAVING min(partner) = artist_id
    UNION
    SELECT partner, origin FROM reach JOIN collaborations USING (artist_id) WHERE origin < partner
), circles AS (SELECT artist_id, min(origin) AS group_id FROM reach GROUP BY ALL)
SELECT artist_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, count(*) - 1 AS collaborators
FROM circles JOIN collaborations USING (artist_id) GROUP BY artist_id, group_id
