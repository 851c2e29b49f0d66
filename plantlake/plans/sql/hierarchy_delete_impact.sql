-- uses: sync_actions
SELECT asset_id, external_id, a.asset_name,
    (SELECT count(*) FROM clean_events WHERE list_contains(asset_ids, asset_id)) AS linked_events,
    (SELECT count(*) FROM stored_files WHERE list_contains(asset_ids, asset_id)) AS linked_files
FROM sync_actions
JOIN assets AS a USING (external_id)
WHERE action = 'delete'
