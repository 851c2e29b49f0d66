-- uses: rest_elements
SELECT raw_table, row_key,
    count(*) AS element_count,
    count(DISTINCT parts) AS distinct_parts,
    count(*) FILTER (
        coalesce(json_type(element, '$.' || key_fields[-1]), 'NULL') IN ('NULL', 'OBJECT', 'ARRAY')
    ) AS without_id
FROM rest_elements
GROUP BY raw_table, row_key
HAVING distinct_parts > 1 OR without_id > 0
