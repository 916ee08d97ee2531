-- uses: good_play_items
SELECT page_id, position, listener_id, fetched_at, played_at, item ->> '$.track.id' AS track_id,
       item ->> '$.track.name' AS track_name
FROM good_play_items
