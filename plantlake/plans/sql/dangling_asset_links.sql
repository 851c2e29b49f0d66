-- uses: event_links
SELECT record_kind, record_id, asset_id AS missing_asset_id, links.external_id,
    count(asset_name) OVER (PARTITION BY record_kind, record_id) AS valid_links
FROM (
    SELECT 'event' AS record_kind, event_id AS record_id, external_id, asset_id FROM event_links
    UNION ALL
    SELECT 'file', file_id, external_id, unnest(list_distinct(asset_ids)) FROM stored_files
) AS links
LEFT JOIN assets USING (asset_id)
QUALIFY asset_name IS NULL
