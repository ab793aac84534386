-- uses: session_events, silver_products
WITH adds AS (
    SELECT session_id, product_id, max(event_timestamp) AS last_added_at, count(DISTINCT event_id) AS add_count
    FROM session_events
    WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL
    GROUP BY ALL
), shoppers AS (
    SELECT session_id, first(customer_id ORDER BY event_timestamp DESC, customer_id DESC) AS customer_id
    FROM session_events
    WHERE customer_id IS NOT NULL
    GROUP BY session_id
)
SELECT session_id, product_id, customer_id, last_added_at, add_count, price_usd
FROM adds LEFT JOIN shoppers USING (session_id) LEFT JOIN silver_products USING (product_id)
WHERE NOT EXISTS (
    SELECT 1 FROM session_events later
    WHERE later.session_id = adds.session_id AND event_type = 'purchase' AND event_timestamp >= last_added_at
)
