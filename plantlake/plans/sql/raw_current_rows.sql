-- uses: writes
SELECT raw_db, raw_table, row_key, write_id, last_updated_time, payload,
    count(*) OVER same_key AS writes,
    min(last_updated_time) OVER same_key AS first_time
FROM writes
WINDOW same_key AS (PARTITION BY raw_db, raw_table, row_key)
QUALIFY is_current
