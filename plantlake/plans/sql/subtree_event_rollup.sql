-- uses: stored_walks, event_links
SELECT reached_id AS asset_id,
    count(DISTINCT w.asset_id) AS subtree_assets,
    count(event_id) FILTER (distance = 0) AS own_events,
    count(DISTINCT event_id) AS subtree_events,
    max(start_time) AS latest_start
FROM stored_walks AS w
LEFT JOIN event_links USING (asset_id)
GROUP BY reached_id
