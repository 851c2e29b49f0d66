-- uses: log_versions
SELECT external_id, description, start_time, end_time, event_type, event_subtype, source_system,
    array_to_string([
        concat(e.key, '=', e.value)
        FOR e IN list_sort(
            map_entries(map_concat(map_from_entries(entries), MAP {'dataSource': origin}))
        )
    ], '|') AS metadata,
    n.asset_id
FROM log_versions
LEFT JOIN asset_names AS n ON asset_name = (doc ->> 'RawAssetNameReferenceColumn')
WHERE is_current
QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY age DESC) = 1
