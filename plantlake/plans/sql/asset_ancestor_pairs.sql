-- uses: stored_walks
SELECT asset_id, reached_id AS ancestor_id, distance FROM stored_walks WHERE distance > 0
