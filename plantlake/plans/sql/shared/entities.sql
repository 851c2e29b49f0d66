SELECT asset_id, variant_no, asset_name[3 * variant_no + 1:] AS spelling, a.external_id,
    'Asset' AS resource_type
FROM (SELECT *, unnest(if(length(asset_name) > 10, [0, 1], [0])) AS variant_no FROM assets) AS a
JOIN data_sets AS d USING (data_set_id)
WHERE d.external_id = 'dataset:aveva-net-assets' AND metadata['FACILITY'] = 'ULA'
