-- uses: event_links
SELECT asset_id, asset_name,
    count(*) AS notifications,
    min(start_time) AS first_start,
    max(start_time) AS last_start,
    min(gap) AS shortest_gap_ms,
    median(gap) AS median_gap_ms
FROM (
    SELECT asset_id, start_time,
        start_time - lag(start_time) OVER (PARTITION BY asset_id ORDER BY start_time) AS gap
    FROM event_links
    WHERE event_subtype = 'notification' AND start_time IS NOT NULL
)
JOIN assets USING (asset_id)
GROUP BY asset_id, asset_name
