SELECT snapshot_id, snapshot_date, product_id, sku, warehouse_id,
       quantity_on_hand, quantity_reserved, quantity_available, batch_no,
       snapshot_id IS NULL OR product_id IS NULL OR coalesce(quantity_on_hand < 0, false) AS is_quarantined
FROM inventory_feed
