-- uses: finished_runs
SELECT job_name,
    strftime(epoch_ms(created_time), '%Y-%m-%d') AS run_day,
    count(*) AS runs,
    count(*) FILTER (NOT succeeded) AS failures,
    coalesce(sum(elements_processed) FILTER (succeeded), 0)::BIGINT AS elements_written,
    avg(duration_seconds) FILTER (succeeded) AS mean_seconds,
    max(duration_seconds) FILTER (succeeded) AS max_seconds,
    arg_max(run_status, age) AS last_status
FROM finished_runs
GROUP BY job_name, run_day
