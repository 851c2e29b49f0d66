-- uses: list_entries
SELECT write_id, row_key,
    last_updated_time AS changed_time,
    lag(value) OVER (PARTITION BY row_key ORDER BY last_updated_time, write_id) AS old_status,
    value AS new_status
FROM writes
JOIN list_entries USING (write_id)
WHERE key = 'systemStatusShortName' AND json_type(doc, '$.to_SystemStatus.results') = 'ARRAY'
QUALIFY old_status IS DISTINCT FROM new_status
