-- uses: music_records, export_file_verdicts
WITH named AS (
    SELECT *, (track)${stripped} AS track_name, (artist)${stripped} AS artist_name,
           record ->> '$.track_uri' AS track_uri, rpad(parts.fraction, 6, '0') AS fraction
    FROM music_records
    WHERE file_id IN (SELECT file_id FROM export_file_verdicts WHERE outcome = 'loaded')
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY place)::INT AS position,
       listener_id, uploaded_at, file_path,
       sha256(concat_ws(chr(31),
           parts.wall || if(fraction = '000000', '', '.' || fraction)
               || if(parts.zone IN ('Z', '-00:00'), '+00:00', parts.zone),
           coalesce(track_uri, ''), (track_name)${folded}, (artist_name)${folded},
           coalesce(nullif(ms_played, 0)::VARCHAR, ''))) AS event_key,
       ended_at, track_uri, track_name, artist_name,
       (nullif(record ->> '$.master_metadata_album_album_name', ''))${stripped} AS album_name,
       ms_played, source_file
FROM named
