-- The records of the usable maintenance responses, with their key parts.
WITH answered AS (
    SELECT DISTINCT response_id, raw_table, fetched_time,
        try_cast(body AS JSON) -> '$.d.results' AS found,
        if(json_type(found) = 'OBJECT', [found], json_extract(found, '$[*]')) AS elements
    FROM rest_responses
    WHERE http_status BETWEEN 200 AND 299
), spread AS (
    SELECT raw_table, unnest(elements) AS element, response_id,
        (generate_subscripts(elements, 1) - 1)::INT AS element_pos,
        fetched_time AS last_updated_time
    FROM answered
    WHERE list_bool_and([json_type(e) = 'OBJECT' FOR e IN elements])
)
SELECT *,
    [
        CASE
            WHEN json_type(element, '$.' || f) = 'NULL' THEN 'extractorDefaultKey'
            WHEN json_type(element, '$.' || f) NOT IN ('OBJECT', 'ARRAY') THEN element ->> f
            ELSE ''
        END
        FOR f IN key_fields
    ] AS parts,
    array_to_string(parts, '') AS row_key
FROM spread
JOIN (VALUES
    ('functional-location', ['Mandt', 'Functionallocation']),
    ('equipment', ['Mandt', 'Equipment']),
    ('workcenter', ['WorkCenterInternalID']),
    ('notification', ['Mandt', 'MaintenanceNotification']),
    ('workorder', ['Mandt', 'MaintenanceOrder'])
) AS keys (raw_table, key_fields) USING (raw_table)
