-- uses: valid_snapshots
SELECT * EXCLUDE (batch_no) FROM valid_snapshots
