-- For each write, the strings of the nested fields that events summarize.
-- uses: writes
SELECT write_id, key,
    [
        entry ->> field FOR entry IN json_extract(doc -> list_name, '$.results[*]')
        IF json_type(entry -> field) = 'VARCHAR'
    ] AS found,
    coalesce(array_to_string(found, ';'), '') AS value
FROM writes
JOIN (VALUES
    ('notification', 'systemStatusCode', 'to_SystemStatus', 'StatusCode'),
    ('notification', 'systemStatusShortName', 'to_SystemStatus', 'StatusShortName'),
    ('workorder', 'maintenanceOperations', 'to_MaintOrderOperation', 'MaintenanceOrderOperation'),
    ('workorder', 'maintenanceConfirmations', 'to_WorkOrderConfirmations', 'MaintOrderConf'),
    ('workorder', 'maintenanceObjects', 'to_WorkOrderObjects', 'ObjectNumber'),
    ('workorder', 'locations', 'to_MaintOrderOperation', 'FunctionalLocation'),
    ('workorder', 'locations', 'to_WorkOrderObjects', 'FunctionalLocation')
) AS nested (raw_table, key, list_name, field) USING (raw_table)
WHERE raw_db = 'sap-extract' AND json_type(doc -> list_name) = 'OBJECT'
