-- uses: incoming_walks, stored_walks
WITH rooted AS (
    SELECT external_id, reached FROM incoming_walks WHERE beyond IS NULL
), managed AS (
    SELECT external_id
    FROM stored_walks
    WHERE beyond IS NULL AND reached IN (SELECT reached FROM rooted)
)
SELECT external_id,
    CASE
        WHEN i.external_id IS NULL THEN if(external_id IN (FROM managed), 'delete', 'keep')
        WHEN external_id NOT IN (SELECT external_id FROM rooted) THEN 'rejected'
        WHEN s.external_id IS NULL THEN 'insert'
        WHEN [i.parent_external_id, i.asset_name, i.description, i.source_system]
            IS NOT DISTINCT FROM
            [s.parent_external_id, s.asset_name, s.description, s.source_system]
            AND list_distinct([label]) = list_distinct(coalesce(label_refs, []))
            AND all_entries = list_sort([
                {key: e.key, value: coalesce(e.value, '')}
                FOR e IN coalesce(map_entries(metadata), [])
            ]) THEN 'unchanged'
        ELSE 'update'
    END AS action,
    if(i.external_id IS NULL, s.parent_external_id, i.parent_external_id) AS parent_external_id,
    coalesce(i.asset_name, s.asset_name) AS asset_name
FROM incoming_assets AS i
FULL JOIN assets AS s USING (external_id)
