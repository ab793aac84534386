-- uses: fact_orders
WITH daily AS (
    SELECT sales_channel, "timestamp"::date AS order_date,
           count(DISTINCT order_id) AS order_count, sum(total_zar) AS revenue_zar
    FROM fact_orders
    GROUP BY ALL
)
SELECT *,
       sum(revenue_zar) OVER (so_far RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS revenue_7d_zar,
       sum(revenue_zar) OVER so_far AS revenue_to_date_zar
FROM daily
WINDOW so_far AS (PARTITION BY sales_channel ORDER BY order_date)
