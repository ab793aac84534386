-- uses: silver_products, stream_product_sales, latest_stock
WITH stock AS (SELECT product_id, sum(quantity_available)::bigint AS units FROM latest_stock GROUP BY 1)
SELECT product_id, sku, name, category,
       coalesce(sales.units_sold, 0) AS units_sold,
       coalesce(sales.revenue_usd, 0) AS revenue_usd,
       coalesce(stock.units, 0) AS current_stock,
       current_stock < 25 AS stockout_risk
FROM silver_products
LEFT JOIN stream_product_sales sales USING (product_id)
LEFT JOIN stock USING (product_id)
