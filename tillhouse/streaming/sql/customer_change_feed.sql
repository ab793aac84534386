-- uses: valid_customer_changes
SELECT * EXCLUDE (batch_no) FROM valid_customer_changes
