-- uses: silver_clickstream, silver_orders
WITH purchases AS (
    SELECT order_id, event_id, customer_id AS buyer
    FROM silver_clickstream
    WHERE event_type = 'purchase' AND order_id IS NOT NULL
)
SELECT order_id, customer_id, sales_channel, count(DISTINCT event_id) AS purchase_events,
       CASE WHEN customer_id IS NULL THEN 'no_order'
            WHEN purchase_events = 0 THEN 'no_event'
            WHEN bool_or(buyer != customer_id) THEN 'customer_differs'
            ELSE 'matched' END AS status
FROM purchases FULL JOIN (SELECT * FROM silver_orders WHERE end_at IS NULL) USING (order_id)
GROUP BY order_id, customer_id, sales_channel
