-- uses: current_rows
WITH numbered AS (
    SELECT raw_table = 'workorder' AS is_order,
        strings['MaintenanceNotification'] AS notification_number,
        if(is_order, strings['MaintenanceOrder'], notification_number) AS own_number,
        strings[if(is_order, 'MaintOrdBasicStartDate', 'CreationDate')] AS written,
        try_cast(regexp_extract(written, '^/Date\((\d{12,13})\)/$', 1) AS BIGINT) AS moment
    FROM current_rows
    WHERE source IN ('sap-extract/notification', 'sap-extract/workorder') AND own_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_order, own_number ORDER BY age DESC) = 1
)
SELECT n.notification_number,
    n.moment AS created_time,
    count(o.own_number) AS order_count,
    min(o.moment) AS first_order_start,
    min(o.moment) - n.moment AS lead_ms
FROM numbered AS n
LEFT JOIN numbered AS o ON o.is_order AND o.notification_number = n.notification_number
WHERE NOT n.is_order
GROUP BY n.notification_number, n.moment
