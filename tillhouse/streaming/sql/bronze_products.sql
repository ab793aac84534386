SELECT product_id, sku, name, category, weight_kg, price_usd, batch_no,
       product_id IS NULL OR sku IS NULL AS is_quarantined
FROM products_feed
