-- The event that each accepted order and child gives, in every write.
-- uses: workorder_records, maintained_names, list_entries
WITH nested AS (
    SELECT write_id, -1 AS pos,
        list({key: key, value: value}) FILTER (key <> 'locations') AS listed,
        flatten(list(found) FILTER (key = 'locations')) AS locations
    FROM list_entries
    GROUP BY write_id
), accepted AS (
    SELECT *,
        list_append(listed, {key: 'pipelineLastUpdatedTime', value: '2024-07-01T00:00:00Z'})
            AS added,
        [e.key FOR e IN added] AS replaced,
        if(
            kind = 'object',
            [strings['FunctionalLocation'], strings['Equipment']],
            list_distinct(list_append(locations, strings['TechnicalObjectLabel']))
        ) AS named
    FROM workorder_records
    LEFT JOIN nested USING (write_id, pos)
    WHERE external_id IS NOT NULL
), links AS (
    SELECT kind, age,
        string_agg(asset_id, ',' ORDER BY if(kind = 'order', asset_id, place)) AS linked
    FROM (
        SELECT kind, age, unnest(named) AS asset_name, generate_subscripts(named, 1) AS place
        FROM accepted
    )
    JOIN maintained_names USING (asset_name)
    GROUP BY kind, age
)
SELECT external_id,
    strings[text_field] AS description,
    times[start_field] AS start_time,
    times[end_field] AS end_time,
    'maintenanceObject' AS event_type,
    event_subtype,
    source_system,
    coalesce(linked, '') AS asset_ids,
    array_to_string([
        concat(e.key, '=', e.value)
        FOR e IN list_sort([f FOR f IN entries IF NOT list_contains(replaced, f.key)] || added)
    ], '|') AS metadata,
    is_current,
    age
FROM accepted
LEFT JOIN links USING (kind, age)
