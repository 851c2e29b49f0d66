-- uses: page_tokens
SELECT p.file_id, page, t.file_id AS target_file_id, token AS drawing_number, count(*) AS hits
FROM page_tokens AS p
JOIN engineering_files AS t ON token = regexp_extract(file_name, '[\pL\p{Nd}_-]+')
WHERE t.file_id <> p.file_id
GROUP BY p.file_id, page, t.file_id, token
