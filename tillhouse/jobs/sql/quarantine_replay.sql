-- uses: silver_products
WITH catalog AS (SELECT sku, list(product_id) AS ids FROM silver_products GROUP BY sku)
SELECT order_item_id, order_id, CASE WHEN len(ids) = 1 THEN ids[1] END AS product_id,
       sku, quantity, unit_price, batch_no,
       CASE WHEN ids IS NULL THEN 'unknown' WHEN len(ids) = 1 THEN 'repaired' ELSE 'ambiguous' END AS outcome
FROM order_items_feed lines LEFT JOIN catalog USING (sku)
WHERE lines.product_id IS NULL AND order_item_id IS NOT NULL AND order_id IS NOT NULL
  AND coalesce(quantity > 0, true)
