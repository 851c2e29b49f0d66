-- A gap at an equal place stands for a replaced character, or for one that the other text lacks.
-- uses: asset_references
WITH mistyped AS (
    SELECT asset_ref, count(*) AS row_count
    FROM asset_references
    WHERE raw_table = 'log-entry' AND asset_ref IS NOT NULL AND named = 0
    GROUP BY asset_ref
), gaps AS (
    SELECT spelling, left(spelling, place) AS head, unnest([
        substr(spelling, place + 1), substr(spelling, place + 2)
    ]) AS tail
    FROM (
        SELECT spelling, unnest(range(length(spelling) + 1)) AS place
        FROM (SELECT asset_ref AS spelling FROM mistyped UNION SELECT asset_name FROM assets)
    )
), near AS (
    SELECT DISTINCT a.spelling AS asset_ref, b.spelling AS near_name
    FROM gaps AS a
    JOIN gaps AS b USING (head, tail)
)
SELECT asset_ref, row_count,
    count(DISTINCT asset_name) AS candidates,
    arg_max(asset_id, [last_updated_time, asset_id]) AS suggested_asset_id,
    arg_max(asset_name, [last_updated_time, asset_id]) AS suggested_name
FROM mistyped
JOIN near USING (asset_ref)
LEFT JOIN assets ON asset_name = near_name
GROUP BY asset_ref, row_count
