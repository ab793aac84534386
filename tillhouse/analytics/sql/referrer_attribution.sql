-- uses: fact_orders, silver_clickstream
WITH sold AS (
    SELECT order_id, customer_id, "timestamp", sum(total_zar) AS total_zar FROM fact_orders GROUP BY ALL
), credited AS (
    SELECT sold.order_id, total_zar,
           first(referrer ORDER BY event_timestamp, referrer) AS first_touch,
           first(referrer ORDER BY event_timestamp DESC, referrer) AS last_touch
    FROM sold LEFT JOIN silver_clickstream touches
        ON touches.customer_id = sold.customer_id AND referrer IS NOT NULL
        AND event_timestamp BETWEEN "timestamp" - INTERVAL 168 HOUR AND "timestamp"
    GROUP BY ALL
)
SELECT model, referrer, count(*) AS order_count, sum(total_zar) AS revenue_zar
FROM credited UNPIVOT INCLUDE NULLS (referrer FOR model IN (first_touch, last_touch))
GROUP BY ALL
