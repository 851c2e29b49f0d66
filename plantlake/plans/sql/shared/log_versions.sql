-- The event that each acceptable write to the log gives.
-- uses: records, asset_names
SELECT records.*,
    'source-name:' || strings['RawExtIdColumn'] AS external_id,
    strings['RawDescriptionColumn'] AS description,
    [
        CASE WHEN json_type(n) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN coalesce(
            try_cast(if(json_type(n) = 'DOUBLE', NULL, n ->> '$') AS BIGINT),
            try_cast(trunc(n::DOUBLE) AS BIGINT),
            if(n::DOUBLE > 0, 9223372036854775807, -9223372036854775807 - 1)
        ) END
        FOR n IN [fields['RawStartDateTimeColumn'], fields['RawEndDateTimeColumn']]
    ] AS period,
    period[1] AS start_time,
    period[2] AS end_time,
    'event-type' AS event_type,
    'event-subtype' AS event_subtype,
    'data-source-name' AS source_system,
    asset_id,
    'Raw: plant-extract.log-entry.' || row_key AS origin,
    [e FOR e IN texts IF NOT regexp_matches(e.key, '^(exclude__|exclude-column-[abc]$)')] AS entries
FROM records
LEFT JOIN asset_names ON asset_name = strings['RawAssetNameReferenceColumn']
WHERE source = 'plant-extract/log-entry' AND external_id IS NOT NULL AND description IS NOT NULL
