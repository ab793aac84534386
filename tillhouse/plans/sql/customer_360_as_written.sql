-- uses: gold_customer_360, fact_orders
SELECT mart.* REPLACE (sold.lines AS order_count)
FROM gold_customer_360 mart
LEFT JOIN (SELECT customer_id, count(*) AS lines FROM fact_orders GROUP BY 1) sold USING (customer_id)
