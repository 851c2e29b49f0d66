-- uses: records
WITH steps AS (
    SELECT *, lag(write_id) OVER history AS previous_write_id, lag(fields) OVER history AS earlier
    FROM records
    WHERE pos = -1
    WINDOW history AS (PARTITION BY raw_db, raw_table, row_key ORDER BY age)
    QUALIFY previous_write_id IS NOT NULL
)
SELECT write_id, field_name, raw_db, raw_table, row_key, previous_write_id,
    CASE
        WHEN NOT map_contains(earlier, field_name) THEN 'added'
        WHEN NOT map_contains(fields, field_name) THEN 'removed'
        ELSE 'changed'
    END AS change_kind,
    earlier[field_name] ->> '$' AS old_value,
    fields[field_name] ->> '$' AS new_value
FROM (
    SELECT *, unnest(list_distinct(map_keys(fields) || map_keys(earlier))) AS field_name FROM steps
)
WHERE (change_kind <> 'changed' OR old_value IS DISTINCT FROM new_value) AND NOT list_has_any(
    [json_type(earlier[field_name]), json_type(fields[field_name])], ['OBJECT', 'ARRAY']
)
