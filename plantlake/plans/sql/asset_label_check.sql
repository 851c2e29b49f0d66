SELECT asset_id,
    coalesce(string_agg(label, ',' ORDER BY label) FILTER (known), '') AS known_labels,
    coalesce(string_agg(label, ',' ORDER BY label) FILTER (NOT known), '') AS dropped_labels,
    bool_or(known AND label IN ('label:functional-location', 'label:equipment')) AS is_link_target
FROM (
    SELECT *, label IN (SELECT external_id FROM label_defs) AS known
    FROM (SELECT asset_id, unnest(list_distinct(label_refs)) AS label FROM assets)
)
GROUP BY asset_id
