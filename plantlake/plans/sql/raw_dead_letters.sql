-- uses: records
WITH mandatory AS (
    SELECT source, list_name, unnest(field_names) AS field_name
    FROM (VALUES
        ('plant-extract/log-entry', '', ['RawExtIdColumn', 'RawDescriptionColumn']),
        ('sap-extract/functional-location', '', ['Functionallocation']),
        ('sap-extract/equipment', '', ['Equipment']),
        ('sap-extract/workcenter', '', ['WorkCenterInternalID', 'WorkCenter', 'WorkCenterDesc']),
        ('sap-extract/notification', '', ['MaintenanceNotification']),
        ('sap-extract/workorder', '', ['MaintenanceOrder']),
        ('sap-extract/workorder', 'to_MaintOrderOperation',
            ['MaintenanceOrder', 'MaintenanceOrderOperation']),
        ('sap-extract/workorder', 'to_WorkOrderConfirmations',
            ['MaintenanceOrder', 'MaintOrderConf', 'MaintOrderConfCntrValue']),
        ('sap-extract/workorder', 'to_WorkOrderObjects',
            ['WorkOrder', 'ObjectNumber', 'ObjectItem'])
    ) AS rules (source, list_name, field_names)
)
SELECT raw_db, raw_table, row_key,
    if(pos < 0, '', list_name || ':' || pos) AS record_path,
    field_name,
    CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN NOT map_contains(fields, field_name) THEN 'absent'
        WHEN (doc ->> field_name) IS NULL THEN 'null'
        ELSE 'not_string'
    END AS reason
FROM records
JOIN mandatory USING (source, list_name)
WHERE is_current AND strings[field_name] IS NULL
    AND (field_name <> 'ObjectItem' OR reason = 'absent')
