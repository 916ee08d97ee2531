-- uses: new_play_items
WITH checked AS (
    SELECT *,
        CASE WHEN (item ->> '$.track.name') IS NULL THEN 'no_name'
             WHEN json_type(item, '$.track.artists') != 'ARRAY' THEN 'bad_artists'
             WHEN (item ->> '$.track.duration_ms') IS NOT NULL
                  AND try_cast(regexp_extract(item ->> '$.track.duration_ms', '^-?\d+$') AS INT) IS NULL
               OR (item ->> '$.track.popularity') IS NOT NULL
                  AND try_cast(regexp_extract(item ->> '$.track.popularity', '^-?\d+$') AS SMALLINT) IS NULL
               OR (item ->> '$.track.explicit') NOT IN ('true', 'false') THEN 'bad_value'
        END AS reject_reason,
        if(reject_reason IS NULL, json_extract(item, '$.track'), NULL) AS track
    FROM new_play_items
)
SELECT listener_id, played_at, reject_reason, track ->> '$.id' AS track_id, track ->> '$.name' AS track_name,
       [json_extract_string(credit, '$.name') FOR credit IN json_extract(track, '$.artists[*]')] AS artist_names,
       track ->> '$.album.id' AS album_id, track ->> '$.album.name' AS album_name,
       track ->> '$.album.release_date' AS album_release_date,
       (track ->> '$.duration_ms')::INT AS duration_ms, (track ->> '$.explicit')::BOOLEAN AS explicit,
       (track ->> '$.popularity')::SMALLINT AS popularity, track ->> '$.external_urls.web' AS track_url
FROM checked
