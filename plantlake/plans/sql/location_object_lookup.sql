-- uses: current_rows
SELECT coalesce(strings['Maintobjectinternalid'], '') AS object_id,
    arg_max(coalesce(strings['Functionallocation'], ''), age) AS functional_location,
    count(*) AS row_count,
    count(*) > 1 AS is_conflict
FROM current_rows
WHERE source = 'sap-extract/functional-location'
    AND list_has_all(map_keys(fields), ['Maintobjectinternalid', 'Functionallocation'])
GROUP BY object_id
