-- uses: silver_inventory
WITH in_force AS (
    SELECT product_id, stock_date, snapshot_date, quantity_available
    FROM (SELECT DISTINCT snapshot_date AS stock_date FROM silver_inventory)
    JOIN silver_inventory ON snapshot_date <= stock_date
    QUALIFY row_number() OVER (
        PARTITION BY product_id, warehouse_id, stock_date
        ORDER BY snapshot_date DESC, snapshot_id DESC, quantity_available DESC
    ) = 1
)
SELECT product_id, stock_date, coalesce(sum(quantity_available), 0)::bigint AS available,
       count(*) AS warehouse_count, count(*) FILTER (snapshot_date < stock_date) AS carried_count,
       available < 25 AS stockout_risk
FROM in_force
GROUP BY product_id, stock_date
