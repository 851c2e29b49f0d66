-- uses: asset_references
SELECT raw_table, asset_ref,
    count(*) AS row_count,
    min(last_updated_time) AS first_time,
    max(last_updated_time) AS last_time,
    min(row_key) AS example_row_key,
    bool_or(named > 0) AS named_elsewhere
FROM asset_references
WHERE asset_ref IS NOT NULL AND eligible = 0
GROUP BY raw_table, asset_ref
