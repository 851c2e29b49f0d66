-- uses: candidates
SELECT c.file_id,
    count(d.file_id) AS derived_files,
    count(d.file_id) FILTER (
        d.metadata['contextInteractivePnIdSourceDocUploadedTime']
        IS DISTINCT FROM coalesce(c.uploaded_time, -1)::VARCHAR
    ) AS outdated_files,
    CASE WHEN derived_files = 0 THEN 'new' WHEN outdated_files > 0 THEN 'stale' ELSE 'current' END
        AS refresh_state
FROM candidates AS c
LEFT JOIN (
    SELECT file_id, metadata
    FROM stored_files
    JOIN data_sets USING (data_set_id)
    WHERE data_sets.external_id = 'dataset:d2-interactive-pnids'
) AS d ON d.metadata['contextInteractivePnIdSourceDocExtId'] = nullif(c.external_id, '')
WHERE verdict = 'valid'
GROUP BY c.file_id
