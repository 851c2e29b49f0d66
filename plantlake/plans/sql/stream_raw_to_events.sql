-- uses: log_versions
SELECT external_id, description, start_time, end_time, asset_id, last_updated_time AS source_time
FROM log_versions
QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY age DESC) = 1
