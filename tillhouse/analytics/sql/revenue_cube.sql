-- uses: fact_orders, dim_customers, silver_products
SELECT grouping(country, category, sales_channel)::int AS grouping_level, country, category, sales_channel,
       sum(total_zar) AS revenue_zar, sum(quantity)::bigint AS units,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM fact_orders LEFT JOIN dim_customers USING (customer_id) LEFT JOIN silver_products USING (product_id)
GROUP BY CUBE (country, category, sales_channel)
HAVING count(*) > 0
