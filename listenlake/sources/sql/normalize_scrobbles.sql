-- uses: good_scrobble_items
WITH named AS (
    SELECT *,
        (if(json_type(item, '$.artist') = 'OBJECT', item ->> '$.artist."#text"', item ->> '$.artist')
        )${stripped} AS artist_name,
        (item ->> '$.name')${stripped} AS track_name,
        (coalesce(if(json_type(item, '$.album') = 'OBJECT', item ->> '$.album."#text"', item ->> '$.album'), '')
        )${stripped} AS album,
        (coalesce(item ->> '$.mbid', ''))${stripped} AS mbid
    FROM good_scrobble_items
)
SELECT page_id, position, listener_id, fetched_at,
       sha256((concat_ws(chr(31), username, uts, artist_name, track_name, album))${folded}
              || chr(31) || mbid) AS event_key,
       scrobbled_at, artist_name, track_name, nullif(album, '') AS album_name
FROM named
WHERE uts IS NOT NULL AND artist_name != '' AND track_name != ''
