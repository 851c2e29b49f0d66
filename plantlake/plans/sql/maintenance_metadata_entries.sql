-- uses: maintenance_records
SELECT raw_table, row_key, entry.key AS meta_key, entry.value AS meta_value
FROM (
    SELECT raw_table, row_key, unnest(entries) AS entry
    FROM maintenance_records
    WHERE is_current AND pos = -1
)
