-- uses: tag_matches
SELECT * FROM tag_matches
