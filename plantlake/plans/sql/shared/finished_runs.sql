SELECT DISTINCT *, [created_time, run_id] AS age, run_status = 'SUCCESS' AS succeeded
FROM job_runs
WHERE run_status IN ('SUCCESS', 'FAILURE')
