-- uses: writes
SELECT raw_db, raw_table,
    f.key AS field_name,
    CASE
        WHEN f.type = 'VARCHAR' THEN 'string'
        WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(f.type)
    END AS value_kind,
    count(*) AS row_count,
    count(*) / any_value(table_rows) AS row_share,
    min(last_updated_time) AS first_time,
    max(last_updated_time) AS last_time
FROM (SELECT *, count(*) OVER (PARTITION BY source) AS table_rows FROM writes WHERE is_current),
    json_each(doc) AS f
GROUP BY raw_db, raw_table, field_name, value_kind
