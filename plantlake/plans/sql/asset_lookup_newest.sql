-- uses: asset_names
SELECT asset_name, asset_id, external_id, last_updated_time, holders AS namesakes
FROM asset_names
JOIN assets USING (asset_name, asset_id)
