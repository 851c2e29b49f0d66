-- The operation behind each operation event, with its hours where they are well written.
-- uses: workorder_records
SELECT *,
    try_cast(regexp_extract(strings['ForecastedWorkQty'], '^\d+(\.\d+)?$') AS DOUBLE) AS planned,
    try_cast(regexp_extract(strings['ConfirmationTotalQuantity'], '^\d+(\.\d+)?$') AS DOUBLE)
        AS confirmed
FROM workorder_records
WHERE kind = 'operation' AND is_current AND external_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY age DESC) = 1
