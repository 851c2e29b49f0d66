-- Each write and each object in the lists of a work order, with its fields.
-- uses: writes
WITH found AS (
    SELECT *, '' AS list_name, -1 AS pos FROM writes
    UNION ALL
    SELECT writes.* REPLACE (NULL AS payload, entry.value AS doc), list_name, entry.key::INT
    FROM writes,
        unnest(['to_MaintOrderOperation', 'to_WorkOrderConfirmations', 'to_WorkOrderObjects'])
            AS lists (list_name),
        json_each(doc -> list_name -> 'results') AS entry
    WHERE source = 'sap-extract/workorder'
        AND json_type(doc -> list_name -> 'results') = 'ARRAY' AND entry.type = 'OBJECT'
)
SELECT *,
    [last_updated_time, write_id, pos] AS age,
    doc::MAP(VARCHAR, JSON) AS fields,
    [{key: f.key, value: f.value ->> '$'} FOR f IN map_entries(fields)] AS texts,
    map_from_entries(
        [(f.key, f.value ->> '$') FOR f IN map_entries(fields) IF json_type(f.value) = 'VARCHAR']
    ) AS strings
FROM found
