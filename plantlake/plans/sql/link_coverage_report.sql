-- uses: asset_references
SELECT raw_table,
    strftime(epoch_ms(last_updated_time), '%Y-%m') AS year_month,
    count(*) AS row_count,
    count(*) - count(asset_ref) AS no_reference,
    count(asset_ref) FILTER (eligible = 0) AS unmatched,
    count(*) FILTER (eligible = 1) AS linked_unique,
    count(*) FILTER (eligible > 1) AS linked_ambiguous,
    count(*) FILTER (eligible > 0) / count(*) AS linked_share
FROM asset_references
GROUP BY raw_table, year_month
