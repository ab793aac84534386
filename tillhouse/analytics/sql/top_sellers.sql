-- uses: gold_product_performance
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY category ORDER BY round(revenue_usd, 4) DESC, product_id) AS revenue,
           row_number() OVER (PARTITION BY category ORDER BY units_sold DESC, product_id) AS units
    FROM gold_product_performance
    WHERE units_sold > 0
)
SELECT category, measure, place::int AS "position", product_id, units_sold, revenue_usd, stockout_risk
FROM ranked UNPIVOT (place FOR measure IN (revenue, units))
WHERE place <= 10
