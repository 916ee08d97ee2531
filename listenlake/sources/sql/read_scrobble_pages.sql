-- uses: good_scrobble_items
SELECT page_id, position, listener_id, fetched_at, batch_id, scrobbled_at FROM good_scrobble_items
