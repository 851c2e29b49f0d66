-- uses: event_links
WITH planned AS (
    SELECT * FROM event_links WHERE event_subtype = 'workorder' AND start_time <= end_time
)
SELECT a.event_id, asset_id, a.external_id, count(*) - 1 AS concurrent
FROM planned AS a
JOIN planned AS b USING (asset_id)
WHERE a.start_time <= b.end_time AND b.start_time <= a.end_time
GROUP BY a.event_id, asset_id, a.external_id
