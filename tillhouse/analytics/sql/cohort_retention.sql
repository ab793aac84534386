-- uses: fact_orders
WITH lines AS (
    SELECT customer_id, total_zar, date_trunc('week', "timestamp")::date AS order_week,
           min(order_week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM fact_orders
), cohorts AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY 1)
SELECT cohort_week, ((order_week - cohort_week) // 7)::int AS week_offset, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(total_zar) AS revenue_zar
FROM lines JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_offset, cohort_size
