-- Orders and their children in every write; a rejected one has no external_id.
-- uses: maintenance_records
SELECT *,
    CASE kind
        WHEN 'order' THEN 'sap.wo:' || strings['MaintenanceOrder']
        WHEN 'operation' THEN 'sap.wo.operation:' || strings['MaintenanceOrder']
            || ':' || strings['MaintenanceOrderOperation']
        WHEN 'confirmation' THEN 'sap.wo.confirmation:' || strings['MaintenanceOrder']
            || ':' || strings['MaintOrderConf'] || ':' || strings['MaintOrderConfCntrValue']
        ELSE 'sap.wo.object:' || strings['WorkOrder'] || ':' || strings['ObjectNumber'] || ':'
            || if(map_contains(fields, 'ObjectItem'), coalesce(doc ->> 'ObjectItem', ''), NULL)
    END AS external_id
FROM maintenance_records
JOIN (VALUES
    ('order', '', 'workorder', 'SAP.Workorder',
        'MaintenanceOrderDesc', 'MaintOrdBasicStartDate', 'MaintOrdBasicEndDate'),
    ('operation', 'to_MaintOrderOperation', 'workorderOperation', 'SAP.WorkorderOperation',
        'OperationDescription', 'OpErlstSchedldExecStrtDte', 'OpLtstSchedldExecEndDte'),
    ('confirmation', 'to_WorkOrderConfirmations', 'workorderConfirmation',
        'SAP.WorkorderConfirmation',
        'OperationDescription', 'OperationConfirmedStartDate', 'OperationConfirmedEndDate'),
    ('object', 'to_WorkOrderObjects', 'workorderItem', 'SAP.WorkorderObject',
        'NotificationDesc', NULL, NULL)
) AS kinds (kind, list_name, event_subtype, source_system, text_field, start_field, end_field)
    USING (list_name)
WHERE raw_table = 'workorder'
