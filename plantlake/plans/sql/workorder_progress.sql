-- uses: workorder_records
WITH children AS (
    SELECT strings['MaintenanceOrder'] AS order_number,
        kind = 'operation' AS is_plan,
        strings[if(is_plan, 'ForecastedWorkQty', 'ActualWorkQuantity')] AS quantity,
        try_cast(regexp_extract(quantity, '^\d+(\.\d+)?$') AS DOUBLE) AS hours,
        try_cast(regexp_extract(strings[end_field], '^/Date\((\d{12,13})\)/$', 1) AS BIGINT) AS ended
    FROM workorder_records
    WHERE kind IN ('operation', 'confirmation') AND is_current AND external_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY age DESC) = 1
)
SELECT order_number,
    count(*) FILTER (is_plan) AS operations,
    coalesce(sum(hours) FILTER (is_plan), 0) AS planned_hours,
    count(*) FILTER (NOT is_plan) AS confirmations,
    coalesce(sum(hours) FILTER (NOT is_plan), 0) AS booked_hours,
    max(ended) FILTER (NOT is_plan) AS last_confirmed_time,
    booked_hours / nullif(planned_hours, 0) AS booked_share
FROM children
GROUP BY order_number
