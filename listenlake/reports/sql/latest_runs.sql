-- uses: load_audit
SELECT row_number() OVER (PARTITION BY listener_id ORDER BY started_at DESC, run_id DESC, job_name)::INT AS position,
       * EXCLUDE (error_message)
FROM load_audit QUALIFY position <= 20
