WITH runs AS (
    SELECT *, max(age) FILTER (run_status = 'SUCCESS') OVER (PARTITION BY job_name) AS success
    FROM (SELECT DISTINCT *, [created_time, run_id] AS age FROM job_runs)
)
SELECT job_name,
    max(created_time) AS last_seen_time,
    arg_max(run_status, age) FILTER (run_status IN ('SUCCESS', 'FAILURE')) AS last_status,
    success[1] AS last_success_time,
    count(*) FILTER (run_status = 'FAILURE' AND (success IS NULL OR age > success))
        AS failures_since_success
FROM runs
GROUP BY job_name, success
