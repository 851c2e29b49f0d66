-- uses: stored_walks, maintained_assets
WITH nearest AS (
    SELECT w.external_id, metadata['MainWorkCenter'] AS work_center, reached, distance
    FROM stored_walks AS w
    JOIN assets AS a ON a.asset_id = reached_id
    WHERE regexp_matches(work_center, '[^\s\pZ]')
    QUALIFY row_number() OVER (PARTITION BY w.external_id ORDER BY distance) = 1
)
SELECT external_id, work_center, reached AS from_external_id, distance
FROM maintained_assets
LEFT JOIN nearest USING (external_id)
