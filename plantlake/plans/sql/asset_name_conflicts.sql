-- uses: maintained_assets
SELECT lookup_name, asset_id, asset_name, external_id,
    count(*) OVER same_name AS namesakes,
    row_number() OVER (same_name ORDER BY last_updated_time DESC, asset_id DESC) = 1 AS is_newest
FROM (
    SELECT *, 'all' AS lookup_name FROM assets
    UNION ALL
    SELECT *, 'maintenance' FROM maintained_assets
)
WINDOW same_name AS (PARTITION BY lookup_name, asset_name)
QUALIFY namesakes > 1
