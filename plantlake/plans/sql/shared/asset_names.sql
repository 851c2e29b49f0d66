-- The newest asset of each name.
SELECT asset_name, arg_max(asset_id, [last_updated_time, asset_id]) AS asset_id, count(*) AS holders
FROM assets
GROUP BY asset_name
