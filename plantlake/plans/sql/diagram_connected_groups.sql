-- uses: tag_matches
WITH RECURSIVE shown AS (
    SELECT DISTINCT file_id, asset_id, min(file_id) OVER (PARTITION BY asset_id) AS first_file
    FROM tag_matches
), edges AS (
    SELECT file_id, first_file AS neighbour FROM shown
    UNION
    SELECT first_file, file_id FROM shown
), reached AS (
    SELECT file_id AS origin, file_id FROM candidates WHERE verdict = 'valid'
    UNION
    SELECT origin, neighbour FROM reached JOIN edges USING (file_id) WHERE neighbour > origin
), members AS (
    SELECT file_id, min(origin) AS group_id FROM reached GROUP BY file_id
)
SELECT file_id, group_id, group_files, group_assets
FROM members
JOIN (
    SELECT group_id,
        count(DISTINCT file_id) AS group_files,
        count(DISTINCT asset_id) AS group_assets
    FROM members
    LEFT JOIN shown USING (file_id)
    GROUP BY group_id
) USING (group_id)
