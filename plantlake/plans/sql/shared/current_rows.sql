-- uses: records
SELECT * FROM records WHERE is_current AND pos = -1
