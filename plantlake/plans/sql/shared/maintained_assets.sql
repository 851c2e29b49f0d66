SELECT *
FROM assets
WHERE list_has_any(label_refs, ['label:functional-location', 'label:equipment'])
