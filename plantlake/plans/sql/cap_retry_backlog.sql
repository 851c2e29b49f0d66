-- uses: current_rows
WITH missed AS (
    SELECT strings['link'] AS link, max(last_updated_time) AS item_time
    FROM current_rows
    WHERE source = 'met/met-alerts-rss-items' AND link IS NOT NULL AND last_updated_time <= (
        SELECT coalesce(max(high_mark), 1)
        FROM state_marks
        WHERE state_key = 'statestore:rss-met-alerts'
    )
    GROUP BY link
)
SELECT link, item_time,
    count(DISTINCT fetch_id) AS attempts,
    last(http_status ORDER BY fetched_time, fetch_id) AS last_status,
    coalesce(bool_or(http_status BETWEEN 200 AND 299), false) AS recoverable
FROM missed
ANTI JOIN current_rows ON source = 'met/met-alerts-cap-items' AND strings['source:uri'] = link
LEFT JOIN cap_fetches ON url = link
GROUP BY link, item_time
