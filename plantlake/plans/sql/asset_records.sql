-- uses: incoming_assets
SELECT external_id, parent_external_id, asset_name, description, source_system, label,
    coalesce(array_to_string([e.key || '=' || e.value FOR e IN all_entries], '|'), '') AS metadata
FROM incoming_assets
