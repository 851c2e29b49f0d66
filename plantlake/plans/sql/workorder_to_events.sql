-- uses: workorder_events
SELECT * FROM workorder_events
