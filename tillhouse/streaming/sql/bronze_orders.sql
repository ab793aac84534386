SELECT order_id, customer_id, "timestamp", sales_channel, currency, batch_no,
       order_id IS NULL OR customer_id IS NULL AS is_quarantined
FROM orders_feed
