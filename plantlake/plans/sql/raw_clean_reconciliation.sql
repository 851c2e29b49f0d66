WITH raw AS (
    SELECT row_key, max(last_updated_time) AS raw_time
    FROM raw_rows
    WHERE raw_db = 'plant-extract' AND raw_table = 'log-entry'
    GROUP BY row_key
), clean AS (
    SELECT origin[length('Raw: plant-extract.log-entry.') + 1:] AS row_key,
        count(*) AS pointing,
        max(coalesce(
            try_cast(regexp_extract(metadata['source:lastUpdatedTime'], '^\d{1,18}$') AS BIGINT), 0
        )) AS clean_time
    FROM (SELECT *, metadata['source:upstreamDataSource'] AS origin FROM clean_events)
    WHERE starts_with(origin, 'Raw: plant-extract.log-entry.')
    GROUP BY row_key
)
SELECT row_key, raw_time, coalesce(pointing, 0) AS event_count, clean_time,
    CASE
        WHEN pointing IS NULL THEN 'missing'
        WHEN raw_time IS NULL THEN 'orphan'
        WHEN clean_time < raw_time THEN 'outdated'
        ELSE 'current'
    END AS sync_state
FROM raw
FULL JOIN clean USING (row_key)
