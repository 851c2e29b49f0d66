SELECT state_key, old_high,
    count(DISTINCT row_key) AS pending_keys,
    count(DISTINCT write_id) AS pending_writes,
    coalesce(max(last_updated_time), old_high) AS new_high
FROM (SELECT *, coalesce(high_mark, 1) AS old_high FROM state_marks) AS m
LEFT JOIN raw_rows AS r
    ON r.raw_db = m.raw_db AND r.raw_table = m.raw_table AND last_updated_time > old_high
GROUP BY state_key, old_high
