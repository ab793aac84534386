-- uses: silver_order_items_all
SELECT * FROM silver_order_items_all WHERE isfinite(quantity * unit_price) IS NOT TRUE
