-- uses: workorder_events
SELECT * FROM workorder_events WHERE event_subtype = 'workorderConfirmation'
