-- uses: silver_order_items_all
SELECT * EXCLUDE (batch_no) FROM silver_order_items_all WHERE isfinite(quantity * unit_price)
