-- uses: gold_product_performance, fact_orders
WITH demand AS (
    SELECT product_id, sum(quantity)::bigint AS units
    FROM fact_orders
    WHERE "timestamp"::date BETWEEN DATE '2025-04-28' AND DATE '2025-05-25'
    GROUP BY product_id
)
SELECT product_id, current_stock, coalesce(units, 0) AS units_28d,
       greatest(current_stock, 0) * 28 / units AS cover_days
FROM gold_product_performance LEFT JOIN demand USING (product_id)
