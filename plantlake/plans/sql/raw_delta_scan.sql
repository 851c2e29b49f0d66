-- uses: writes
SELECT state_key, row_key, raw_db, raw_table, payload, last_updated_time
FROM state_marks
JOIN writes USING (raw_db, raw_table)
WHERE is_current AND last_updated_time > coalesce(high_mark, 1)
