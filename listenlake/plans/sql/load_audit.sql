WITH starts AS (
    SELECT run_id, listener_id, job_name, min(logged_at) AS started_at
    FROM run_events WHERE status = 'running' GROUP BY ALL
), finishes AS (
    SELECT * FROM run_events WHERE status IN ('succeeded', 'failed')
    QUALIFY row_number() OVER (
        PARTITION BY run_id, listener_id, job_name
        ORDER BY logged_at DESC, status, inserted_count DESC, extracted_count DESC, error_message DESC) = 1
)
SELECT run_id, listener_id, job_name, started_at, logged_at AS finished_at,
       coalesce(f.status, 'running') AS status,
       if(f.status = 'succeeded', extracted_count, NULL) AS extracted_count,
       if(f.status = 'succeeded', inserted_count, NULL) AS inserted_count,
       if(f.status = 'failed', error_message, NULL) AS error_message
FROM starts FULL JOIN finishes f USING (run_id, listener_id, job_name)
