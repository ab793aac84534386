-- uses: dim_customers, silver_products, fact_orders, fact_inventory, fact_clickstream
WITH children (child_table, column_name, key_value) AS (
    SELECT 'fact_orders', 'customer_id', customer_id FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'product_id', product_id FROM fact_orders
    UNION ALL SELECT 'fact_inventory', 'product_id', product_id FROM fact_inventory
    UNION ALL SELECT 'fact_clickstream', 'customer_id', customer_id FROM fact_clickstream
    UNION ALL SELECT 'fact_clickstream', 'product_id', product_id FROM fact_clickstream
    UNION ALL SELECT 'fact_clickstream', 'order_id', order_id FROM fact_clickstream
    UNION ALL SELECT 'silver_order_items', 'order_id', order_id FROM silver_order_items
), parents (column_name, key_value) AS (
    SELECT 'customer_id', customer_id FROM dim_customers
    UNION ALL SELECT 'product_id', product_id FROM silver_products
    UNION ALL SELECT 'order_id', order_id FROM fact_orders
)
SELECT child_table, column_name, key_value, count(*) AS row_count
FROM children ANTI JOIN parents USING (column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
