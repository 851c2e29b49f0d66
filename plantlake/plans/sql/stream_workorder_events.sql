-- uses: workorder_versions
SELECT external_id, event_subtype, description, start_time, end_time, asset_ids,
    age[1] AS source_time
FROM workorder_versions
QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY age DESC) = 1
