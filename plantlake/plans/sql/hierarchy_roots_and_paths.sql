-- uses: stored_walks
SELECT a.external_id, reached AS root_external_id, distance AS depth, name_path
FROM assets AS a
LEFT JOIN stored_walks AS w ON w.asset_id = a.asset_id AND beyond IS NULL
