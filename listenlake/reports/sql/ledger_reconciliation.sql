-- uses: load_audit
WITH held AS (
    SELECT listener_id, 'recently_played' AS job_name, count(*) AS held_rows FROM raw_plays GROUP BY listener_id
    UNION ALL SELECT listener_id, 'scrobbles', count(*) FROM raw_scrobbles GROUP BY listener_id
    UNION ALL SELECT listener_id, 'export_import', count(*) FROM raw_export GROUP BY listener_id
), runs AS (
    SELECT listener_id, job_name, sum(inserted_count)::BIGINT AS inserted,
           count(*) FILTER (status = 'running') AS unfinished
    FROM load_audit WHERE job_name IN ('recently_played', 'scrobbles', 'export_import') GROUP BY ALL
)
SELECT listener_id, job_name, coalesce(inserted, 0) AS logged_rows, coalesce(held_rows, 0) AS stored_rows,
       stored_rows - logged_rows AS unlogged_rows, coalesce(unfinished, 0) AS open_runs
FROM held FULL JOIN runs USING (listener_id, job_name)
