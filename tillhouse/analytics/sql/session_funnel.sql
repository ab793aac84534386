-- uses: session_events
WITH carts AS (
    SELECT *, event_type = 'add_to_cart' AND bool_or(event_type = 'product_view')
                  OVER (PARTITION BY session_id, device_type ORDER BY event_timestamp) AS follows_view
    FROM session_events
), purchases AS (
    SELECT *, event_type = 'purchase' AND bool_or(follows_view)
                  OVER (PARTITION BY session_id, device_type ORDER BY event_timestamp) AS follows_cart
    FROM carts
)
SELECT device_type, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (event_type = 'product_view') AS viewed,
       count(DISTINCT session_id) FILTER (follows_view) AS carted,
       count(DISTINCT session_id) FILTER (follows_cart) AS purchased,
       count(DISTINCT session_id) FILTER (event_type = 'purchase') AS any_purchase,
       any_purchase / sessions AS conversion_rate
FROM purchases
GROUP BY device_type
