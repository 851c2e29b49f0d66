-- uses: tag_matches
SELECT asset_id, external_id,
    spelling AS asset_name,
    count(DISTINCT file_id) AS diagrams,
    count(page) AS pages
FROM entities
LEFT JOIN tag_matches USING (asset_id)
WHERE variant_no = 0
GROUP BY asset_id, external_id, spelling
