-- uses: rest_elements
SELECT raw_table, row_key, element::VARCHAR AS payload, response_id, element_pos, last_updated_time
FROM rest_elements
QUALIFY row_number() OVER (
    PARTITION BY raw_table, row_key ORDER BY [last_updated_time, response_id, element_pos] DESC
) = 1
