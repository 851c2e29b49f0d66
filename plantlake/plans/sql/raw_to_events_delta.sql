-- uses: log_versions
SELECT external_id, description, start_time, end_time, asset_id,
    last_updated_time AS source_time,
    if(external_id IN (SELECT external_id FROM clean_events), 'update', 'insert') AS action,
    max(last_updated_time) OVER () AS new_high
FROM log_versions
WHERE is_current AND last_updated_time > (
    SELECT coalesce(max(high_mark), 1)
    FROM state_marks
    WHERE state_key = 'statestore:my-raw-to-clean-pipeline'
)
QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY age DESC) = 1
