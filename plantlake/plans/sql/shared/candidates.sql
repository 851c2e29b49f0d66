-- uses: engineering_files
SELECT *,
    octet_length(file_bytes) AS byte_count,
    CASE
        WHEN byte_count > 52428800 THEN 'too_large'
        WHEN file_bytes[:5] IS DISTINCT FROM '%PDF-'::BLOB THEN 'not_pdf'
        WHEN page_count IS NULL THEN 'unreadable'
        WHEN page_count > 50 THEN 'too_many_pages'
        ELSE 'valid'
    END AS verdict
FROM engineering_files
WHERE mime_type = 'application/pdf' AND metadata['DOCUMENT TYPE CODE'] = 'XB'
