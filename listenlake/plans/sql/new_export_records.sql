-- The first record of each event in loose files that is not stored yet.
-- uses: normalize_export
SELECT * FROM normalize_export ANTI JOIN raw_export USING (listener_id, event_key)
QUALIFY row_number() OVER (
    PARTITION BY listener_id, event_key ORDER BY uploaded_at, file_path, file_id, position) = 1
