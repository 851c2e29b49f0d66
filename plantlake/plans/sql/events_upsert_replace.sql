-- uses: workorder_events
SELECT external_id, if(event_id IS NULL, 'inserted', 'replaced') AS action, event_id,
    description, start_time, end_time, event_subtype, NULL::BIGINT AS data_set_id, asset_ids,
    metadata
FROM workorder_events
LEFT JOIN (SELECT external_id, event_id FROM clean_events) USING (external_id)
UNION ALL
SELECT external_id, 'kept', event_id, description, start_time, end_time, event_subtype, data_set_id,
    coalesce(array_to_string(asset_ids, ','), ''),
    coalesce(array_to_string(
        [concat(e.key, '=', e.value) FOR e IN list_sort(map_entries(metadata))], '|'
    ), '')
FROM clean_events
ANTI JOIN workorder_events USING (external_id)
