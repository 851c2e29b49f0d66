-- uses: current_rows
WITH alerts AS (
    SELECT *,
        [strings['effective'], strings['expires']] AS written,
        [
            epoch_ms(try_cast(regexp_extract(t, '^.{10}T.*(Z|[+-][\d:]+)$') AS TIMESTAMPTZ))
            FOR t IN written
        ] AS period
    FROM current_rows
    WHERE source = 'met/met-alerts-cap-items'
)
SELECT 'met-cap-id:' || row_key AS external_id,
    concat(strings['headline'], ' - ', strings['description']) AS description,
    period[1] AS start_time,
    period[2] AS end_time,
    'Met Alert' AS event_type,
    strings['event'] AS event_subtype,
    'Met Norway' AS source_system,
    (SELECT data_set_id FROM data_sets AS d WHERE d.external_id = 'ds:src002:met') AS data_set_id,
    array_to_string([
        concat(e.key, '=', e.value)
        FOR e IN list_sort(map_entries(map_concat(map_from_entries(texts), MAP {
            'source:upstreamDataSource': 'Raw: met.met-alerts-cap-items.' || row_key,
            'source:lastUpdatedTime': last_updated_time::VARCHAR
        })))
    ], '|') AS metadata
FROM alerts
WHERE list_count(period) = list_count(written)
