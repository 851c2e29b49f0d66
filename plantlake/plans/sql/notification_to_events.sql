-- uses: notification_events
SELECT * EXCLUDE (all_entries),
    array_to_string([concat(e.key, '=', e.value) FOR e IN all_entries], '|') AS metadata
FROM notification_events
