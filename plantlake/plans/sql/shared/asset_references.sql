-- The reference of each current log entry, notification and work order, and who has that name.
-- uses: current_rows, asset_names, maintained_names
WITH referring AS (
    SELECT raw_table, row_key, last_updated_time,
        strings[if(raw_table = 'log-entry', 'RawAssetNameReferenceColumn', 'TechnicalObjectLabel')]
            AS written,
        if(regexp_matches(written, '[^\s\pZ]'), written, NULL) AS asset_ref
    FROM current_rows
    WHERE source IN ('plant-extract/log-entry', 'sap-extract/notification', 'sap-extract/workorder')
)
SELECT referring.*,
    coalesce(a.holders, 0) AS named,
    coalesce(if(raw_table = 'log-entry', a.holders, m.holders), 0) AS eligible
FROM referring
LEFT JOIN asset_names AS a ON a.asset_name = asset_ref
LEFT JOIN maintained_names AS m ON m.asset_name = asset_ref
