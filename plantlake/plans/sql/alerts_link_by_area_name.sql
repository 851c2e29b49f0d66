-- uses: current_rows
WITH places AS (
    SELECT *
    FROM assets
    WHERE list_contains(label_refs, 'label:location')
    QUALIFY row_number() OVER (
        PARTITION BY asset_name ORDER BY last_updated_time DESC, asset_id DESC
    ) = 1
), alerts AS (
    SELECT 'met-cap-id:' || row_key AS external_id,
        if(json_type(doc, '$.area.areaDesc') = 'VARCHAR', doc ->> '$.area.areaDesc', NULL)
            AS area_desc
    FROM current_rows
    WHERE source = 'met/met-alerts-cap-items'
)
SELECT alerts.*, asset_id, places.external_id AS asset_external_id
FROM alerts
LEFT JOIN places ON asset_name = area_desc
