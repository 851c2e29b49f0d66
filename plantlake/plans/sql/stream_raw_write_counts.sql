-- uses: writes
SELECT raw_db, raw_table,
    floor(last_updated_time / 3600000)::BIGINT * 3600000 AS hour_start,
    count(*) AS writes,
    count(DISTINCT row_key) AS row_keys,
    sum(strlen(payload))::BIGINT AS payload_bytes
FROM writes
GROUP BY raw_db, raw_table, hour_start
