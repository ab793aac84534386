-- uses: valid_order_changes
SELECT * EXCLUDE (batch_no) FROM valid_order_changes
