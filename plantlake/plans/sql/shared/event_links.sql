-- Each stored event with each distinct asset id that it lists.
SELECT *, unnest(list_distinct(asset_ids)) AS asset_id FROM clean_events
