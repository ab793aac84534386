-- uses: valid_customer_changes
WITH entries AS (
    SELECT * EXCLUDE (op), false AS deleted FROM valid_customer_changes WHERE op IS DISTINCT FROM 'd'
    UNION ALL BY NAME
    SELECT "before".customer_id AS customer_id, ts_ms, true AS deleted FROM customers_feed WHERE op = 'd'
), winners AS (
    SELECT * FROM entries
    WHERE ts_ms IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, ts_ms
        ORDER BY deleted DESC, batch_no DESC, email DESC, first_name DESC, last_name DESC,
                 registration_date DESC, loyalty_tier DESC, country DESC, is_active DESC, updated_at DESC
    ) = 1
), lives AS (
    SELECT *, count(*) FILTER (deleted) OVER so_far AS life, lead(ts_ms) OVER so_far AS end_at
    FROM winners
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY ts_ms)
)
SELECT customer_id,
       last_value(COLUMNS(* EXCLUDE (customer_id, ts_ms, batch_no, deleted, life, end_at)) IGNORE NULLS)
           OVER (PARTITION BY customer_id, life ORDER BY ts_ms),
       ts_ms AS start_at, end_at
FROM lives
WHERE NOT deleted
