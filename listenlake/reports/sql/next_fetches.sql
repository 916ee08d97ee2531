WITH wanted AS (
    SELECT listener_id, unnest(['recently_played', 'scrobbles']) AS stream_name FROM listeners
)
SELECT listener_id, stream_name,
       if(played_at IS NULL, NULL, make_timestamptz(greatest(epoch_us(played_at) // unit - 1, 0) * unit)) AS since
FROM wanted FULL JOIN load_cursors USING (listener_id, stream_name)
JOIN (VALUES ('recently_played', 1000), ('scrobbles', 1000000)) units(stream_name, unit) USING (stream_name)
