-- uses: bronze_customers, bronze_orders, bronze_order_items
-- uses: bronze_products, bronze_inventory, bronze_clickstream
SELECT 'customers' AS feed, batch_no, is_quarantined FROM bronze_customers
UNION ALL SELECT 'orders', batch_no, is_quarantined FROM bronze_orders
UNION ALL SELECT 'order_items', batch_no, is_quarantined FROM bronze_order_items
UNION ALL SELECT 'products', batch_no, is_quarantined FROM bronze_products
UNION ALL SELECT 'inventory', batch_no, is_quarantined FROM bronze_inventory
UNION ALL SELECT 'clickstream', batch_no, is_quarantined FROM bronze_clickstream
