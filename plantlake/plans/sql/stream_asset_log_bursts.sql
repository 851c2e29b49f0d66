-- uses: records
WITH activity AS (
    SELECT strings['RawAssetNameReferenceColumn'] AS asset_ref, last_updated_time AS moment, age,
        moment - lag(moment) OVER (PARTITION BY asset_ref ORDER BY age) AS gap
    FROM records
    WHERE source = 'plant-extract/log-entry' AND regexp_matches(asset_ref, '[^\s\pZ]')
)
SELECT asset_ref, min(moment) AS start_time, max(moment) AS end_time, count(*) AS writes
FROM (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY asset_ref ORDER BY age) AS burst
    FROM activity
)
GROUP BY asset_ref, burst
HAVING count(*) >= 3
