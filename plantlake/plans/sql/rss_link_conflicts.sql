-- uses: current_rows
SELECT strings['link'] AS link,
    count(*) AS item_count,
    min(last_updated_time) AS first_time,
    max(last_updated_time) AS last_time,
    arg_max(row_key, age) AS newest_row_key
FROM current_rows
WHERE source = 'met/met-alerts-rss-items' AND link IS NOT NULL
GROUP BY link
HAVING item_count > 1
