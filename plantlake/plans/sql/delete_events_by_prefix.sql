SELECT event_id, external_id, event_type, event_subtype, last_updated_time
FROM clean_events
WHERE NOT starts_with(external_id, 'sap.wo')
