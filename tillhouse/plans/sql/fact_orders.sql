-- uses: silver_orders, silver_order_items
SELECT order_item_id, order_id, customer_id, product_id, "timestamp", sales_channel,
       quantity, unit_price, currency,
       CASE currency WHEN 'USD' THEN 17.50 WHEN 'EUR' THEN 19.20 WHEN 'AUD' THEN 11.80 ELSE 1 END::double
           AS exchange_rate,
       quantity * unit_price * exchange_rate AS total_zar
FROM silver_order_items JOIN silver_orders USING (order_id)
WHERE end_at IS NULL
