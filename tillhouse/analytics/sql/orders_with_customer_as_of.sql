-- uses: silver_customers, silver_orders
SELECT order_id, placed.customer_id, "timestamp", history.start_at AS version_start_at, loyalty_tier, country
FROM silver_orders placed LEFT JOIN silver_customers history
    ON history.customer_id = placed.customer_id
    AND history.start_at::hugeint * 1000 <= epoch_us("timestamp")
    AND coalesce(history.end_at::hugeint * 1000 > epoch_us("timestamp"), true)
WHERE placed.end_at IS NULL
