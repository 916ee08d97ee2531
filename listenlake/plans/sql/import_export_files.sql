-- uses: new_export_records
SELECT * EXCLUDE (file_id, position, uploaded_at, file_path) FROM new_export_records
