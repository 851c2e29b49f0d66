-- Each stored asset with itself and every asset above it, and the parent beyond that one.
SELECT asset_id, external_id, asset_id AS reached_id, external_id AS reached,
    parent_external_id AS beyond, 0 AS distance, asset_name AS name_path, [asset_id] AS passed
FROM assets
UNION ALL
SELECT w.asset_id, w.external_id, a.asset_id, a.external_id, a.parent_external_id, distance + 1,
    a.asset_name || '/' || name_path, list_append(passed, a.asset_id)
FROM stored_walks AS w
JOIN assets AS a ON a.external_id = beyond
WHERE NOT list_contains(passed, a.asset_id)
