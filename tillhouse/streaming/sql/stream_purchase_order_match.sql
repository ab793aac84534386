-- uses: silver_clickstream, valid_order_changes
SELECT DISTINCT event_id, event_timestamp AS purchased_at, order_id, "timestamp" AS ordered_at,
       epoch_us(event_timestamp) - epoch_us("timestamp") AS delay_micros
FROM silver_clickstream JOIN valid_order_changes USING (order_id)
WHERE event_type = 'purchase' AND abs(delay_micros) <= 3600000000
