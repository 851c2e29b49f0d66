-- uses: log_versions
SELECT external_id, description, start_time, end_time, event_type, event_subtype, source_system,
    (SELECT data_set_id FROM data_sets WHERE external_id = 'dataset:plant-log') AS data_set_id,
    asset_id,
    array_to_string([
        concat(e.key, '=', e.value)
        FOR e IN list_sort(map_entries(map_concat(map_from_entries(entries), MAP {
            'source:upstreamDataSource': origin,
            'source:lastUpdatedTime': last_updated_time::VARCHAR
        })))
    ], '|') AS metadata
FROM log_versions
WHERE is_current
QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY age DESC) = 1
