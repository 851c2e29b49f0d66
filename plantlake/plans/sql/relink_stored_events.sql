-- uses: asset_names
SELECT event_id,
    metadata['RawAssetNameReferenceColumn'] AS asset_ref,
    asset_id AS matched_asset_id,
    CASE
        WHEN asset_id IS NULL THEN 'unmatched'
        WHEN list_contains(asset_ids, asset_id) THEN 'already_linked'
        ELSE 'added'
    END AS outcome,
    coalesce(array_to_string(list_append(asset_ids, if(outcome = 'added', asset_id, NULL)), ','), '')
        AS asset_ids
FROM clean_events
LEFT JOIN asset_names ON asset_name = metadata['RawAssetNameReferenceColumn']
WHERE asset_ref IS NOT NULL
