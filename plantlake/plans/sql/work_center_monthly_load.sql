-- uses: operations
SELECT coalesce(strings['WorkCenter'], '') AS work_center,
    coalesce(strftime(epoch_ms(try_cast(
        regexp_extract(strings['OpErlstSchedldExecStrtDte'], '^/Date\((\d{12,13})\)/$', 1) AS BIGINT
    )), '%Y-%m'), 'unknown') AS year_month,
    count(*) AS operations,
    count(DISTINCT strings['MaintenanceOrder']) AS order_count,
    coalesce(sum(planned), 0) AS planned_hours,
    coalesce(sum(confirmed), 0) AS confirmed_hours,
    count(*) - count(planned + confirmed) AS bad_quantities
FROM operations
GROUP BY work_center, year_month
