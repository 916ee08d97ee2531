-- uses: plays, keyed_events
WITH evidence AS (
    SELECT (track_name)${stripped}${folded} AS track_key, (artist_names[1])${stripped}${folded} AS artist_key,
           track_id, artist_ids[1] AS artist_id, count(*) AS plays
    FROM plays WHERE track_id IS NOT NULL AND artist_ids[1] IS NOT NULL GROUP BY ALL
)
SELECT listener_id, source_key AS event_key,
       first(e.track_id ORDER BY plays DESC, e.track_id, artist_id) AS track_id,
       first(artist_id ORDER BY plays DESC, e.track_id, artist_id) AS artist_id, count(plays) AS candidates
FROM keyed_events LEFT JOIN evidence e USING (track_key, artist_key)
WHERE source = 'scrobble' GROUP BY listener_id, source_key
