-- Each loose export file once, and whether it counts as music history.
SELECT DISTINCT file_id, listener_id, upload_id, uploaded_at, file_path,
       string_split(file_path, '/')[-1] AS source_file,
       file_path NOT LIKE '%/%'
           OR regexp_full_match(source_file, '(?i:endsong_|streaming_history_audio_).*\.json') AS wanted,
       if(json_valid(body), body, NULL)::JSON AS document
FROM export_files
WHERE zip_bytes IS NULL
