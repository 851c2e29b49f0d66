-- uses: workorder_records
UNPIVOT (
    SELECT count(*) FILTER (kind = 'order') AS input_rows_total,
        count(external_id) FILTER (kind = 'order') AS output_workorders_total,
        count(external_id) FILTER (kind = 'operation') AS output_wo_operations_total,
        count(external_id) FILTER (kind = 'confirmation') AS output_wo_confirmations_total,
        count(external_id) FILTER (kind = 'object') AS output_wo_objects_total,
        count(*) - count(external_id) AS errors
    FROM workorder_records
    WHERE is_current
) ON COLUMNS(*) INTO NAME metric VALUE metric_value
