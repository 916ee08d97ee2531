-- uses: export_file_verdicts, new_export_records
SELECT file_id, listener_id, upload_id, file_path, outcome,
       if(outcome = 'loaded', music_count, NULL) AS extracted_count,
       if(outcome = 'loaded', element_count - music_count, NULL) AS skipped_count,
       if(outcome = 'loaded', (SELECT count(*) FROM new_export_records n WHERE n.file_id = v.file_id), NULL)::INT
           AS inserted_count
FROM export_file_verdicts v
