-- uses: silver_order_items
SELECT product_id, count(*) AS line_count, sum(quantity)::bigint AS units_sold,
       sum(quantity * unit_price) AS revenue_usd
FROM silver_order_items
GROUP BY product_id
