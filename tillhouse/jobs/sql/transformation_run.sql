-- uses: silver_order_items_quarantined, gold_customer_360, gold_product_performance, gold_web_conversions
SELECT 'silver_customers' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS key_count
    FROM silver_customers
UNION ALL SELECT 'silver_orders', count(*), count(DISTINCT order_id) FROM silver_orders
UNION ALL SELECT 'silver_products', count(*), count(DISTINCT product_id) FROM silver_products
UNION ALL SELECT 'silver_order_items', count(*), count(DISTINCT order_item_id) FROM silver_order_items
UNION ALL SELECT 'silver_order_items_quarantined', count(*), count(DISTINCT order_item_id)
    FROM silver_order_items_quarantined
UNION ALL SELECT 'silver_inventory', count(*), count(DISTINCT snapshot_id) FROM silver_inventory
UNION ALL SELECT 'silver_clickstream', count(*), count(DISTINCT event_id) FROM silver_clickstream
UNION ALL SELECT 'gold_customer_360', count(*), count(DISTINCT customer_id) FROM gold_customer_360
UNION ALL SELECT 'gold_product_performance', count(*), count(DISTINCT product_id)
    FROM gold_product_performance
UNION ALL SELECT 'gold_web_conversions', count(*), count(DISTINCT device_type) FROM gold_web_conversions
