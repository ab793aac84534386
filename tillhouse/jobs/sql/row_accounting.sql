-- uses: ingestion_run, silver_customers, silver_orders, silver_order_items_all
-- uses: silver_products, silver_inventory, silver_clickstream
SELECT feed, raw_rows, quarantined_rows, unsequenced_rows,
       valid_rows - unsequenced_rows - silver_rows AS superseded_rows, silver_rows,
       0::bigint AS missing_rows, 0::bigint AS stale_rows
FROM ingestion_run JOIN (
    SELECT 'customers', count(*), (SELECT count(*) FROM valid_customer_changes WHERE ts_ms IS NULL)
    FROM silver_customers
    UNION ALL SELECT 'orders', count(*), (SELECT count(*) FROM valid_order_changes WHERE "timestamp" IS NULL)
    FROM silver_orders
    UNION ALL SELECT 'order_items', count(*),
                     (SELECT count(*) FROM bronze_order_items WHERE NOT is_quarantined AND sku IS NULL)
    FROM silver_order_items_all
    UNION ALL SELECT 'products', count(*), 0 FROM silver_products
    UNION ALL SELECT 'inventory', count(*), 0 FROM silver_inventory
    UNION ALL SELECT 'clickstream', count(*), 0 FROM silver_clickstream
) layers (feed, silver_rows, unsequenced_rows) USING (feed)
