-- uses: maintenance_records, maintained_names, list_entries
WITH statuses AS (
    SELECT write_id, list({key: key, value: value}) AS added, list(key) AS replaced
    FROM list_entries
    GROUP BY write_id
)
SELECT 'sap.notification:' || strings['MaintenanceNotification'] AS external_id,
    strings['NotificationText'] AS description,
    times['RequiredStartDate'] AS start_time,
    times['RequiredEndDate'] AS end_time,
    'maintenanceObject' AS event_type,
    'notification' AS event_subtype,
    'SAP.Notification' AS source_system,
    asset_id,
    list_sort(list_concat(
        [e FOR e IN entries IF NOT list_contains(coalesce(replaced, []), e.key)], added
    )) AS all_entries
FROM maintenance_records
LEFT JOIN statuses USING (write_id)
LEFT JOIN maintained_names ON asset_name = strings['TechnicalObjectLabel']
WHERE raw_table = 'notification' AND is_current AND external_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY age DESC) = 1
