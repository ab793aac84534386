SELECT order_item_id, order_id, product_id, sku, quantity, unit_price, batch_no,
       order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL
           OR coalesce(quantity <= 0, false) AS is_quarantined
FROM order_items_feed
