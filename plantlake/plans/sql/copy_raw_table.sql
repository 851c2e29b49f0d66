-- uses: writes
SELECT 'plant-archive' AS raw_db, raw_table, row_key, payload,
    source = 'plant-extract/log-entry' AS copied
FROM writes
WHERE is_current AND source IN ('plant-extract/log-entry', 'plant-archive/log-entry')
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY copied DESC) = 1
