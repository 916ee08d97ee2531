-- The first item of each landed play that is not stored yet.
-- uses: good_play_items
SELECT * FROM good_play_items ANTI JOIN raw_plays USING (listener_id, played_at)
QUALIFY row_number() OVER (PARTITION BY listener_id, played_at ORDER BY fetched_at, page_id, position) = 1
