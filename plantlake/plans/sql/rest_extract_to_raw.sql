-- uses: extracted_rows
SELECT * FROM extracted_rows
