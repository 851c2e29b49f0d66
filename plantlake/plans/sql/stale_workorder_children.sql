-- uses: workorder_records
WITH produced AS (
    SELECT external_id FROM workorder_records WHERE is_current AND external_id IS NOT NULL
)
SELECT external_id, event_id,
    regexp_extract(external_id, '^sap\.wo\.(operation|confirmation|object):', 1) AS child_kind,
    split_part(external_id, ':', 2) AS order_number
FROM clean_events
WHERE child_kind <> ''
    AND external_id NOT IN (SELECT * FROM produced)
    AND 'sap.wo:' || order_number IN (SELECT * FROM produced)
