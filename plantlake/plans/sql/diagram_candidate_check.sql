-- uses: candidates
SELECT file_id, external_id, byte_count, page_count, verdict FROM candidates
