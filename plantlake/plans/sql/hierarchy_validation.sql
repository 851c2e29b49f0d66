-- uses: incoming_walks
WITH faults AS (
    SELECT external_id, if(len(passed) = 1, 'self_parent', 'cycle') AS problem
    FROM incoming_walks
    WHERE beyond = external_id
    UNION ALL
    SELECT external_id, 'dangling_parent'
    FROM incoming_assets
    WHERE parent_external_id NOT IN (SELECT external_id FROM incoming_assets)
), problems AS (
    SELECT *, NULL AS cause_external_id FROM faults
    UNION ALL
    SELECT external_id, 'duplicate_id', NULL FROM incoming_assets WHERE raw_row_count > 1
    UNION ALL
    SELECT external_id, 'stranded', arg_min(reached, len(passed)) AS cause
    FROM incoming_walks
    WHERE reached IN (SELECT external_id FROM faults)
    GROUP BY external_id
    HAVING cause <> external_id
)
SELECT external_id, problem, parent_external_id, cause_external_id
FROM problems
JOIN incoming_assets USING (external_id)
