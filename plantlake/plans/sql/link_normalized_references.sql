-- uses: asset_references
WITH forms AS (
    SELECT spelling, regexp_replace(
        translate(trim(spelling, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        '^0+(\d+)$', '\1'
    ) AS form
    FROM (SELECT asset_ref AS spelling FROM asset_references UNION SELECT asset_name FROM assets)
)
SELECT row_key, asset_ref,
    CASE
        WHEN asset_name = asset_ref THEN 'exact'
        WHEN asset_id IS NOT NULL THEN 'normalized'
        ELSE 'none'
    END AS match_kind,
    asset_id
FROM asset_references
JOIN forms ON spelling = asset_ref
LEFT JOIN (SELECT * FROM maintained_assets JOIN forms ON spelling = asset_name) AS a USING (form)
WHERE raw_table = 'notification'
QUALIFY row_number() OVER (
    PARTITION BY row_key ORDER BY match_kind, a.last_updated_time DESC, asset_id DESC
) = 1
