-- uses: page_tokens, entities
SELECT file_id, page, asset_id, spelling AS matched_text, count(*) AS hits
FROM page_tokens
JOIN (SELECT *, regexp_extract_all(spelling, '[\pL\p{Nd}_-]+') AS wanted FROM entities)
    ON token = wanted[1]
WHERE tokens[place:place + len(wanted) - 1] = wanted
GROUP BY file_id, page, asset_id, spelling
QUALIFY row_number() OVER (PARTITION BY file_id, page, asset_id ORDER BY length(spelling) DESC) = 1
