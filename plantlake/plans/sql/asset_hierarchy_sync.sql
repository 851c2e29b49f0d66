-- uses: sync_actions
SELECT * FROM sync_actions
