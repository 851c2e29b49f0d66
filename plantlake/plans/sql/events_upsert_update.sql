-- uses: notification_events
SELECT external_id,
    CASE WHEN event_id IS NULL THEN 'inserted' WHEN i.external_id IS NULL THEN 'kept'
        ELSE 'updated' END AS action,
    event_id,
    coalesce(i.description, s.description) AS description,
    coalesce(i.start_time, s.start_time) AS start_time,
    coalesce(i.end_time, s.end_time) AS end_time,
    coalesce(i.event_subtype, s.event_subtype) AS event_subtype,
    data_set_id,
    coalesce(asset_id::VARCHAR, array_to_string(asset_ids, ','), '') AS asset_ids,
    coalesce(array_to_string([
        concat(e.key, '=', e.value)
        FOR e IN list_sort(map_entries(map_concat(metadata, map_from_entries(all_entries))))
    ], '|'), '') AS metadata
FROM notification_events AS i
FULL JOIN clean_events AS s USING (external_id)
