-- The newest location or piece of equipment of each name.
-- uses: maintained_assets
SELECT asset_name, arg_max(asset_id, [last_updated_time, asset_id]) AS asset_id, count(*) AS holders
FROM maintained_assets
GROUP BY asset_name
