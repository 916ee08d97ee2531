-- uses: export_documents, music_records
SELECT file_id, d.listener_id, d.upload_id, d.file_path,
       CASE WHEN NOT d.wanted THEN 'ignored'
            WHEN document IS NULL THEN 'malformed'
            WHEN json_type(document) != 'ARRAY' THEN 'not_array'
            WHEN count(ended_at) < count(time_text) THEN 'bad_time'
            WHEN count(ms_played) < count(ms_text) THEN 'bad_ms_played'
            ELSE 'loaded'
       END AS outcome,
       count(place)::INT AS music_count, json_array_length(document)::INT AS element_count
FROM export_documents d LEFT JOIN music_records USING (file_id)
GROUP BY file_id, d.listener_id, d.upload_id, d.file_path, d.wanted, document
