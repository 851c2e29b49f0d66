-- uses: candidates
WITH latest AS (
    SELECT file_id, convert_results
    FROM diagram_results
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY created_time DESC, result_id DESC) = 1
), converted AS (
    SELECT file_id, entry.page, arg_max(entry, place) AS last_entry
    FROM latest, unnest(convert_results) WITH ORDINALITY AS entries (entry, place)
    WHERE entry.page IS NOT NULL
    GROUP BY file_id, entry.page
), images AS (
    SELECT file_id, page, 'convSvg:' AS id_prefix, '.svg' AS suffix, 'image/svg+xml' AS image_type,
        last_entry.svg AS image
    FROM converted
    UNION ALL
    SELECT file_id, page, 'convPng:', '.png', 'image/png', last_entry.png FROM converted
)
SELECT file_id AS source_file_id,
    id_prefix || coalesce(c.external_id, file_id::VARCHAR) || ':page' || page AS external_id,
    page,
    regexp_replace(file_name, '\.\w{1,5}$', '') || '-page' || page || suffix AS file_name,
    image_type AS mime_type,
    folder,
    coalesce(source_system, 'interactive-pnid-pipeline') AS source_system,
    (SELECT data_set_id FROM data_sets WHERE external_id = 'dataset:d2-interactive-pnids')
        AS data_set_id,
    array_to_string([
        concat(e.key, '=', e.value)
        FOR e IN list_sort(map_entries(map_concat(metadata, MAP {
            'contextInteractivePnIdSourceDocExtId': coalesce(c.external_id, ''),
            'contextInteractivePnIdSourceDocUploadedTime': coalesce(uploaded_time, -1)::VARCHAR,
            'contextAgent': 'Interactive P&ID pipeline',
            'contextAlgorithm': 'Copy from source file'
        })))
        IF e.key NOT IN
            ('content:dos_extension', 'content:object_name', 'content:r_object_id', 'files:name')
    ], '|') AS metadata,
    octet_length(image) AS byte_count
FROM candidates AS c
JOIN images USING (file_id)
WHERE verdict = 'valid' AND image IS NOT NULL
