-- The records of loose history files that name a track, an artist and a time.
-- uses: export_documents
WITH records AS (
    SELECT * EXCLUDE (document, elements), unnest(elements) AS record,
           generate_subscripts(elements, 1) AS place
    FROM (SELECT *, json_extract(document, '$[*]') AS elements FROM export_documents WHERE wanted)
), fields AS (
    SELECT *,
        coalesce(nullif(record ->> '$.master_metadata_track_name', ''),
                 nullif(record ->> '$.trackName', '')) AS track,
        coalesce(nullif(record ->> '$.master_metadata_album_artist_name', ''),
                 nullif(record ->> '$.artistName', '')) AS artist,
        coalesce(nullif(record ->> '$.ts', ''), nullif(record ->> '$.endTime', '')) AS time_text,
        if(json_exists(record, '$.ms_played'), record ->> '$.ms_played', record ->> '$.msPlayed') AS ms_text
    FROM records
)
SELECT *,
       regexp_extract(time_text, '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d+))?(Z|[+-]\d\d:\d\d)$',
                      ['wall', 'fraction', 'zone']) AS parts,
       if(parts['wall'] != '', try_cast(time_text AS TIMESTAMPTZ), NULL) AS ended_at,
       try_cast(regexp_extract(ms_text, '^-?\d+$') AS INT) AS ms_played
FROM fields
WHERE track IS NOT NULL AND artist IS NOT NULL AND time_text IS NOT NULL
