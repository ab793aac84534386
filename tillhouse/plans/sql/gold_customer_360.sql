-- uses: dim_customers, fact_orders
SELECT customer_id, first_name, last_name, loyalty_tier, country,
       sum(total_zar) AS lifetime_value_zar,
       nullif(count(DISTINCT order_id), 0) AS order_count,
       max("timestamp") AS last_order_date,
       (DATE '2025-05-26' - last_order_date::date)::int AS days_since_last_order
FROM dim_customers LEFT JOIN fact_orders USING (customer_id)
GROUP BY customer_id, first_name, last_name, loyalty_tier, country
