-- uses: maintenance_records
WITH master AS (
    SELECT *,
        strings[if(raw_table = 'equipment', 'Parentreference', 'Superiorfunctionallocation')]
            AS above,
        if(regexp_matches(above, '[^\s\pZ]'), 'sap.floc:' || above, NULL) AS named_parent
    FROM maintenance_records
    WHERE is_current
), mapped AS (
    SELECT id_prefix || strings[id_field] AS external_id,
        coalesce(if(raw_table = 'workcenter', NULL, named_parent), root) AS parent_external_id,
        strings[name_field] AS asset_name,
        strings[text_field] AS description,
        source_system,
        if(wanted IN (SELECT d.external_id FROM label_defs AS d), wanted, NULL) AS label,
        list_sort([{key: e.key, value: coalesce(e.value, '')} FOR e IN entries]) AS all_entries,
        age
    FROM master
    JOIN (VALUES
        ('functional-location', 'sap.floc:', 'Functionallocation', 'Functionallocation',
            'Functionallocation', NULL, 'SAP.Floc', 'label:functional-location'),
        ('equipment', 'sap.eq:', 'Equipment', 'Equipment', 'Equipment',
            'synthetic:unassignedEquipmentRoot', 'SAP.Equipment', 'label:equipment'),
        ('workcenter', 'sap.workcenter:', 'WorkCenterInternalID', 'WorkCenter', 'WorkCenterDesc',
            'synthetic:workCenterRoot', 'SAP.WorkCenter', 'label:work-center')
    ) AS kinds (raw_table, id_prefix, id_field, name_field, text_field, root, source_system, wanted)
        USING (raw_table)
    WHERE external_id || asset_name || description IS NOT NULL
)
SELECT * EXCLUDE (age), count(*) OVER (PARTITION BY external_id) AS raw_row_count
FROM mapped
QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY age DESC) = 1
UNION ALL
VALUES
    ('synthetic:unassignedEquipmentRoot', NULL, 'Unassigned equipment',
        'Synthetic root node for unassigned equipment.', 'assetPipeline', NULL, [], 1),
    ('synthetic:workCenterRoot', NULL, 'Work centers',
        'Synthetic root node for work centers.', 'assetPipeline', NULL, [], 1)
