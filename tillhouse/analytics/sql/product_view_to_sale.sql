-- uses: silver_products, silver_clickstream, silver_order_items
WITH counts AS (
    SELECT product_id,
           (SELECT count(DISTINCT session_id) FROM silver_clickstream seen
            WHERE seen.product_id = listed.product_id AND event_type = 'product_view') AS view_sessions,
           (SELECT count(DISTINCT session_id) FROM silver_clickstream added
            WHERE added.product_id = listed.product_id AND event_type = 'add_to_cart') AS cart_sessions,
           (SELECT count(DISTINCT order_id) FROM silver_order_items sold
            WHERE sold.product_id = listed.product_id) AS order_count
    FROM silver_products listed
)
SELECT *, order_count / nullif(view_sessions, 0) AS orders_per_view FROM counts
