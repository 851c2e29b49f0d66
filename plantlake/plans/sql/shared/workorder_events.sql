-- uses: workorder_versions
SELECT * EXCLUDE (is_current, age)
FROM workorder_versions
WHERE is_current
QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY age DESC) = 1
