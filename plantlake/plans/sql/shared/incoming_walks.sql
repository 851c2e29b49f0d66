-- Each incoming asset with itself and every asset above it, and the parent beyond that one.
-- uses: incoming_assets
SELECT external_id, external_id AS reached, parent_external_id AS beyond, [external_id] AS passed
FROM incoming_assets
UNION ALL
SELECT w.external_id, a.external_id, a.parent_external_id, list_append(passed, a.external_id)
FROM incoming_walks AS w
JOIN incoming_assets AS a ON a.external_id = beyond
WHERE NOT list_contains(passed, beyond)
