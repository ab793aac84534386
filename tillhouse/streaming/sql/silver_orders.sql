-- uses: valid_order_changes
WITH winners AS (
    SELECT * FROM valid_order_changes
    WHERE "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, "timestamp"
        ORDER BY batch_no DESC, customer_id DESC, sales_channel DESC, currency DESC
    ) = 1
)
SELECT order_id, customer_id, "timestamp",
       last_value(sales_channel IGNORE NULLS) OVER so_far AS sales_channel,
       last_value(currency IGNORE NULLS) OVER so_far AS currency,
       "timestamp" AS start_at,
       lead("timestamp") OVER so_far AS end_at
FROM winners
WINDOW so_far AS (PARTITION BY order_id ORDER BY "timestamp")
