-- uses: current_rows
WITH places AS (
    SELECT *,
        'location:' || row_key AS external_id,
        json_extract(doc, '$.geometry.coordinates[*]') AS written,
        [n FOR n IN written IF json_type(n) IN ('BIGINT', 'UBIGINT', 'DOUBLE')] AS numbers,
        if(len(written) = 2 AND len(numbers) = 2, numbers::DOUBLE[], NULL) AS coordinates
    FROM current_rows
    WHERE source = 'met/locations' AND strings['name'] IS NOT NULL
)
SELECT external_id,
    strings['name'] AS asset_name,
    strings['feature'] AS description,
    coordinates[1] AS longitude,
    coordinates[2] AS latitude,
    (SELECT data_set_id FROM data_sets WHERE external_id = 'ds:src002:met') AS data_set_id,
    if(external_id IN (SELECT external_id FROM assets), 'update', 'insert') AS action
FROM places
