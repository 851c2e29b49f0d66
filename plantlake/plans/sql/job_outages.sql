-- uses: finished_runs
SELECT job_name,
    arg_min(run_id, age) AS first_run_id,
    min(created_time) AS start_time,
    count(*) AS failures,
    recovery[1] AS recovered_time,
    recovery[1] - min(created_time) AS outage_ms
FROM (
    SELECT *, min(age) FILTER (succeeded) OVER (PARTITION BY job_name ORDER BY age DESC) AS recovery
    FROM finished_runs
)
WHERE NOT succeeded
GROUP BY job_name, recovery
