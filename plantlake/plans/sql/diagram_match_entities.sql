-- uses: entities
SELECT * FROM entities
