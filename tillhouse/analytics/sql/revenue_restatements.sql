-- uses: valid_order_changes, bronze_order_items
-- Rebuilds the whole sales fact for every delivery.
WITH deliveries AS (
    SELECT batch_no AS delivery, lead(batch_no) OVER (ORDER BY batch_no) AS next_delivery
    FROM (SELECT batch_no FROM orders_feed UNION SELECT batch_no FROM order_items_feed)
), versions AS (
    SELECT * FROM valid_order_changes JOIN deliveries ON batch_no <= delivery
    WHERE "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY delivery, order_id, "timestamp"
        ORDER BY batch_no DESC, customer_id DESC, sales_channel DESC, currency DESC
    ) = 1
), current_orders AS (
    SELECT delivery, order_id, max("timestamp")::date AS order_date,
           CASE arg_max(currency, "timestamp") FILTER (currency IS NOT NULL)
               WHEN 'USD' THEN 17.50 WHEN 'EUR' THEN 19.20 WHEN 'AUD' THEN 11.80 ELSE 1 END::double AS rate
    FROM versions GROUP BY delivery, order_id
), current_lines AS (
    SELECT * FROM bronze_order_items JOIN deliveries ON batch_no <= delivery
    WHERE NOT is_quarantined AND sku IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY delivery, order_item_id
        ORDER BY sku DESC, batch_no DESC, order_id DESC, product_id DESC, quantity DESC, unit_price DESC
    ) = 1
), sold AS (
    SELECT delivery, next_delivery, order_item_id, order_date, (quantity, unit_price, rate) AS terms,
           quantity * unit_price * rate AS total
    FROM current_lines JOIN current_orders USING (delivery, order_id)
    WHERE isfinite(quantity * unit_price)
), earlier AS (
    SELECT * REPLACE (next_delivery AS delivery) FROM sold WHERE next_delivery IS NOT NULL
)
SELECT delivery AS batch_no, order_date,
       count(*) FILTER (earlier.total IS NULL) AS added_lines,
       count(*) FILTER (sold.total IS NULL) AS removed_lines,
       count(*) FILTER (earlier.terms != sold.terms) AS changed_lines,
       coalesce(sum(earlier.total), 0) AS old_revenue_zar, coalesce(sum(sold.total), 0) AS new_revenue_zar
FROM sold FULL JOIN earlier USING (delivery, order_item_id, order_date)
GROUP BY delivery, order_date
HAVING added_lines + removed_lines + changed_lines > 0
