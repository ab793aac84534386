-- Per row of any feed, whether it fails each rule of its gate.
SELECT 'customers' AS feed, batch_no, MAP {
    'valid_customer_id': "after".customer_id IS NULL,
    'valid_email': "after".email IS NULL,
    'valid_loyalty_tier': "after".loyalty_tier NOT IN ('bronze', 'silver', 'gold')
} AS fails FROM customers_feed
UNION ALL SELECT 'orders', batch_no, MAP {
    'valid_order_id': order_id IS NULL,
    'valid_customer_ref': customer_id IS NULL
} FROM orders_feed
UNION ALL SELECT 'order_items', batch_no, MAP {
    'valid_order_item_id': order_item_id IS NULL,
    'valid_order_ref': order_id IS NULL,
    'valid_product_ref': product_id IS NULL,
    'valid_quantity': quantity <= 0
} FROM order_items_feed
UNION ALL SELECT 'products', batch_no, MAP {
    'valid_product_id': product_id IS NULL,
    'valid_sku': sku IS NULL
} FROM products_feed
UNION ALL SELECT 'inventory', batch_no, MAP {
    'valid_snapshot_id': snapshot_id IS NULL,
    'valid_product_ref': product_id IS NULL,
    'valid_quantity_on_hand': quantity_on_hand < 0
} FROM inventory_feed
UNION ALL SELECT 'clickstream', batch_no, MAP {
    'valid_event_id': event_id IS NULL,
    'valid_event_type': event_type IS NULL,
    'valid_event_timestamp': event_timestamp IS NULL
} FROM clickstream_feed
