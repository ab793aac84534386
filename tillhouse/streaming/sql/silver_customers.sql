-- uses: valid_customer_changes
WITH winners AS (
    SELECT * FROM valid_customer_changes
    WHERE ts_ms IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, ts_ms
        ORDER BY batch_no DESC, email DESC, first_name DESC, last_name DESC, registration_date DESC,
                 loyalty_tier DESC, country DESC, is_active DESC, updated_at DESC
    ) = 1
)
SELECT customer_id,
       last_value(COLUMNS(* EXCLUDE (customer_id, op, ts_ms, batch_no)) IGNORE NULLS) OVER so_far,
       ts_ms AS start_at,
       lead(ts_ms) OVER so_far AS end_at
FROM winners
WINDOW so_far AS (PARTITION BY customer_id ORDER BY ts_ms)
