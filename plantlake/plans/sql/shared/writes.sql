-- Each raw write once; doc is its payload, or an empty object if that is malformed.
SELECT *,
    raw_db || '/' || raw_table AS source,
    row_number() OVER (
        PARTITION BY raw_db, raw_table, row_key ORDER BY last_updated_time DESC, write_id DESC
    ) = 1 AS is_current,
    coalesce(json_type(try_cast(payload AS JSON)) = 'OBJECT', false) AS well_formed,
    if(well_formed, payload, '{}')::JSON AS doc
FROM (SELECT DISTINCT * FROM raw_rows)
