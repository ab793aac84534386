-- uses: valid_events
SELECT * EXCLUDE (batch_no) FROM valid_events
