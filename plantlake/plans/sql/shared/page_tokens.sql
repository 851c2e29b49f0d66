-- Every token on the pages of valid diagrams, with its place among the page's tokens.
-- uses: candidates
SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
FROM (
    SELECT file_id, generate_subscripts(page_texts, 1)::INT AS page,
        regexp_extract_all(unnest(page_texts), '[\pL\p{Nd}_-]+') AS tokens
    FROM candidates
    WHERE verdict = 'valid'
)
