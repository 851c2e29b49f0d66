-- Each alert with the places from which a ray to the east crosses an odd number of its edges.
-- uses: current_rows
WITH rings AS (
    SELECT 'met-cap-id:' || row_key AS external_id,
        strings['severity'] AS severity,
        regexp_extract_all(doc ->> '$.area.polygon', '\S+') AS pairs,
        [try_cast(split(pair, ',') AS DOUBLE[]) FOR pair IN pairs] AS ring
    FROM current_rows
    WHERE source = 'met/met-alerts-cap-items' AND len(pairs) >= 4 AND ring[1] = ring[-1]
        AND list_bool_and([regexp_full_match(p, '-?\d+(\.\d+)?,-?\d+(\.\d+)?') FOR p IN pairs])
), places AS (
    SELECT asset_id, asset_name,
        try_cast(regexp_extract(metadata['latitude'], '^-?\d+(\.\d+)?$') AS DOUBLE) AS latitude,
        try_cast(regexp_extract(metadata['longitude'], '^-?\d+(\.\d+)?$') AS DOUBLE) AS longitude
    FROM assets
    WHERE list_contains(label_refs, 'label:location')
)
SELECT external_id, asset_id, asset_name, severity
FROM (SELECT external_id, severity, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
JOIN places ON latitude >= least(a[1], b[1]) AND latitude < greatest(a[1], b[1])
WHERE longitude < a[2] + (latitude - a[1]) / (b[1] - a[1]) * (b[2] - a[2])
GROUP BY external_id, asset_id, asset_name, severity
HAVING count(*) % 2 = 1
