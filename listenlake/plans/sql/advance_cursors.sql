-- uses: good_play_items, complete_scrobble_batches
WITH reached AS (
    SELECT listener_id, 'recently_played' AS stream_name, max(played_at) AS newest_at
    FROM good_play_items GROUP BY listener_id
    UNION ALL
    SELECT listener_id, 'scrobbles', max(newest_at)
    FROM complete_scrobble_batches WHERE complete AND newest_at IS NOT NULL GROUP BY listener_id
)
SELECT listener_id, stream_name, greatest(c.played_at, newest_at) AS played_at,
       if(c.played_at IS NULL OR newest_at > c.played_at, TIMESTAMPTZ '2024-05-01 00:00:00Z', updated_at)
           AS updated_at
FROM load_cursors c FULL JOIN reached USING (listener_id, stream_name)
