-- uses: alerted_places
SELECT * FROM alerted_places
