-- uses: new_play_items
SELECT listener_id, played_at, item ->> '$.track.id' AS track_id,
       item ->> '$.track.name' AS track_name, page_id
FROM new_play_items
