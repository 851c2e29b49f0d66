SELECT data_set_id,
    CASE
        WHEN external_id IS NOT NULL THEN 'known'
        WHEN data_set_id IS NULL THEN 'unassigned'
        ELSE 'unknown'
    END AS resolution,
    external_id,
    count(*) FILTER (store = 'assets') AS asset_count,
    count(*) FILTER (store = 'events') AS event_count,
    count(*) FILTER (store = 'files') AS file_count
FROM (
    SELECT data_set_id, 'assets' AS store FROM assets
    UNION ALL
    SELECT data_set_id, 'events' FROM clean_events
    UNION ALL
    SELECT data_set_id, 'files' FROM stored_files
)
FULL JOIN data_sets USING (data_set_id)
GROUP BY data_set_id, external_id
