SELECT f.*
FROM stored_files AS f
JOIN data_sets AS d USING (data_set_id)
WHERE d.external_id = 'dataset:d2-lci-files'
