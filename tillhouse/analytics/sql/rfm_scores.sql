-- uses: gold_customer_360
SELECT customer_id,
       (1 + 5 * (rank() OVER (ORDER BY days_since_last_order DESC) - 1) // count(*) OVER ())::int
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::int AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY round(lifetime_value_zar, 4)) - 1) // count(*) OVER ())::int
           AS value_score
FROM gold_customer_360
WHERE order_count IS NOT NULL
