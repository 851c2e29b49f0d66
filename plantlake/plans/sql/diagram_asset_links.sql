-- uses: tag_matches
WITH links AS (
    SELECT file_id,
        list_distinct(coalesce(asset_ids, [])) AS held,
        list_distinct(coalesce(matched, [])) AS shown,
        list_sort(list_distinct(held || shown)) AS united
    FROM candidates
    LEFT JOIN (SELECT file_id, list(asset_id) AS matched FROM tag_matches GROUP BY file_id)
        USING (file_id)
    WHERE verdict = 'valid'
)
SELECT file_id,
    coalesce(array_to_string(united, ','), '') AS asset_ids,
    len(shown) AS detected,
    len(united) - len(held) AS added,
    len(united) - len(shown) AS unconfirmed
FROM links
