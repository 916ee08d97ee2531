-- uses: load_audit
SELECT job_name, timezone('UTC', coalesce(started_at, finished_at))::DATE AS run_date, count(*) AS run_count,
       count(*) FILTER (status = 'failed') AS failed_count, count(*) FILTER (status = 'running') AS open_count,
       coalesce(sum(inserted_count), 0)::BIGINT AS inserted_rows,
       (list(ms ORDER BY ms))[(95 * count(ms) + 99) // 100] AS p95_ms
FROM (
    SELECT *, if(finished_at >= started_at, (epoch_us(finished_at) - epoch_us(started_at)) // 1000, NULL) AS ms
    FROM load_audit
)
GROUP BY job_name, run_date
