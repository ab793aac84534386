-- uses: dim_customers, dim_products, fact_orders, fact_inventory, fact_clickstream
SELECT *, row_count = key_count AS key_is_unique
FROM (
    SELECT 'dim_customers', count(*), count(DISTINCT customer_id) FROM dim_customers
    UNION ALL SELECT 'dim_products', count(*), count(DISTINCT product_id) FROM dim_products
    UNION ALL SELECT 'fact_orders', count(*), count(DISTINCT order_item_id) FROM fact_orders
    UNION ALL SELECT 'fact_inventory', count(*), count(DISTINCT snapshot_id) FROM fact_inventory
    UNION ALL SELECT 'fact_clickstream', count(*), count(DISTINCT event_id) FROM fact_clickstream
) counts (table_name, row_count, key_count)
